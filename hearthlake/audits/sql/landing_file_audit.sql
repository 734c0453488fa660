WITH classified AS (
    SELECT *, try_cast(content AS JSON) AS page,
        CASE WHEN source_name NOT IN (SELECT source_name FROM source_registry) THEN 'unregistered'
            WHEN file_path NOT LIKE '%.json' THEN 'not_json'
            WHEN content = '' THEN 'empty'
            WHEN regexp_full_match(content, '[ \t\r\n]+') THEN 'blank'
            WHEN NOT json_valid(content) THEN 'unreadable'
            WHEN json_type(page) <> 'OBJECT' OR json_type(page, '$.resultList') NOT IN ('ARRAY', 'NULL')
                THEN 'wrong_shape'
            WHEN json_array_length(page, '$.resultList') > 0 THEN 'ok'
            ELSE 'no_listings' END AS status
    FROM landed_files
)
SELECT file_path, source_name, strlen(content) AS size_bytes, status,
    if(status = 'ok', json_array_length(page, '$.resultList'), 0)::INT AS listing_count,
    CASE WHEN status = 'ok' THEN nullif(first(file_path) OVER copies, file_path) END AS duplicate_of
FROM classified
WINDOW copies AS (PARTITION BY status, content ORDER BY arrival_time, file_path)
