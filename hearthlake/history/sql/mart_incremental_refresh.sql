WITH earlier AS (
    SELECT * FROM listing_history WHERE ingestion_time < TIMESTAMPTZ '2024-06-28 00:00:00Z'
), states AS (
    SELECT *, false AS is_new FROM ({{plans/current_rows earlier}})
    UNION ALL SELECT *, true FROM ({{plans/current_rows listing_history}})
), marked AS (
    SELECT {{plans/place_names}}, is_new, if(is_new, price, NULL) AS price,
        count(*) OVER (PARTITION BY listing_id, source_file_path) = 1 AS changed
    FROM states
)
SELECT city_name, locality_name,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN NOT bool_or(is_new) THEN 'removed'
        WHEN bool_or(changed) THEN 'recomputed' ELSE 'kept' END AS action,
    count(price) AS listing_count, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM marked GROUP BY city_name, locality_name
