WITH ranked AS (
    SELECT listing_id, source_file_path, price, modified_ts, date_trunc('month', ingestion_time)::DATE AS month,
        dense_rank() OVER (PARTITION BY listing_id ORDER BY {{plans/newest_first}}) AS age
    FROM listing_history
), merged AS (
    SELECT * FROM ranked QUALIFY age = min(age) OVER (PARTITION BY listing_id ORDER BY month)
)
SELECT listing_id, first(COLUMNS(['source_file_path', 'price', 'modified_ts']) ORDER BY age),
    min(month) AS inserted_month, count(DISTINCT month) - 1 AS update_count
FROM merged GROUP BY listing_id
