WITH rejections AS (
    SELECT DISTINCT listing_id, source_file_modification_time AS rejected_at
    FROM ({{plans/evaluated_rows}}) WHERE listing_id > 0 AND NOT is_valid
)
SELECT rejections.*, min(source_file_modification_time) AS recovered_at
FROM rejections LEFT JOIN listing_history valid ON valid.listing_id = rejections.listing_id
    AND source_file_modification_time > rejected_at AND source_file_modification_time <= rejected_at + INTERVAL 336 HOUR
GROUP BY ALL
