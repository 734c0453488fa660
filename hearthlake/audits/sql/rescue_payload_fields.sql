SELECT file_path, listing_index::INT AS listing_index, payload_key,
    if(declared_type IS NULL, 'unknown_key', 'wrong_type') AS reason,
    value::VARCHAR AS value_json
FROM ({{audits/payload_fields}})
WHERE json_type <> 'null' AND NOT CASE declared_type
    WHEN 'string' THEN true
    WHEN 'bigint' THEN regexp_full_match(value, '-?\d+') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(value, '-?\d+') AND try_cast(value::VARCHAR AS INT) IS NOT NULL
    WHEN 'double' THEN json_type = 'number'
    WHEN 'array' THEN json_type = 'array'
    ELSE false END
