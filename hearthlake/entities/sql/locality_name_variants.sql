WITH spellings AS (
    SELECT locality_id, trim(locality_name, ' ') AS locality_name, count(*) AS listing_count
    FROM ({{plans/current_rows listing_history}}) GROUP BY ALL
)
SELECT *,
    first(locality_name) OVER (PARTITION BY locality_id ORDER BY listing_count DESC, locality_name) AS canonical_name,
    count(*) OVER (PARTITION BY locality_id) AS variant_count
FROM spellings WHERE locality_id IS NOT NULL AND locality_name <> ''
