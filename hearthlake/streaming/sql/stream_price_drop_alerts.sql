WITH ranked AS (
    SELECT DISTINCT listing_id, ingestion_time, price, source_file_path,
        dense_rank() OVER (PARTITION BY listing_id ORDER BY {{plans/newest_first}}) AS age
    FROM listing_history
), takeovers AS (
    SELECT * FROM ranked QUALIFY age = min(age) OVER (PARTITION BY listing_id ORDER BY ingestion_time)
)
SELECT listing_id, ingestion_time, lag(price) OVER (PARTITION BY listing_id ORDER BY ingestion_time) AS old_price,
    price AS new_price, source_file_path
FROM takeovers
QUALIFY new_price < old_price AND 100 * new_price <= 95 * old_price
