WITH sightings AS (
    SELECT *, source_type = 'object_store' AND strftime(ingestion_time, '%Y-%m') = '2024-05' AS is_bad
    FROM listing_history
), remaining AS (
    SELECT * FROM sightings WHERE NOT is_bad
), counts AS (
    SELECT listing_id, count(*) FILTER (is_bad) AS withdrawn_rows, count(*) FILTER (NOT is_bad) AS remaining_rows
    FROM sightings GROUP BY listing_id
)
SELECT listing_id,
    CASE WHEN withdrawn_rows = 0 THEN 'untouched' WHEN remaining_rows = 0 THEN 'deleted'
        WHEN earlier.is_bad THEN 'restored' ELSE 'kept' END AS action,
    withdrawn_rows, remaining_rows, earlier.price AS previous_price,
    later.source_file_path, later.modified_ts, later.price
FROM counts
JOIN ({{plans/current_rows sightings}}) AS earlier USING (listing_id)
LEFT JOIN ({{plans/current_rows remaining}}) AS later USING (listing_id)
