WITH as_json AS (
    SELECT source_name, to_json(COLUMNS(lambda name: name NOT SIMILAR TO 'source_.*|ingestion_time'))::VARCHAR
    FROM staged_listings
)
SELECT source_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(*) FILTER (value = '[]' OR value SIMILAR TO '" *"') AS blank_rows,
    count(DISTINCT value) AS distinct_values,
    min(try_cast(value AS DOUBLE)) AS min_number, max(try_cast(value AS DOUBLE)) AS max_number
FROM as_json UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_name))))
GROUP BY ALL
