($1)::VARCHAR::DECIMAL(38, 12)::DECIMAL(38, 4)::DOUBLE
