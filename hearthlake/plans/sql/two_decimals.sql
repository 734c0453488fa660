($1)::VARCHAR::DECIMAL(38, 9)::DECIMAL(38, 2)::DOUBLE
