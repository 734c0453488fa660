WITH marked AS (
    SELECT listing_id, price, source_file_modification_time AS seen,
        seen > lag(seen) OVER (PARTITION BY listing_id ORDER BY seen) + INTERVAL 336 HOUR AS after_gap
    FROM listing_history
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY listing_id ORDER BY seen) AS spell FROM marked
)
SELECT listing_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS sighting_count,
    min(price) AS min_price, max(price) AS max_price
FROM numbered GROUP BY listing_id, spell
