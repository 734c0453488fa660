WITH sightings AS (
    SELECT DISTINCT listing_id, source_file_modification_time AS seen, source_file_path, price FROM listing_history
), marked AS (
    SELECT *,
        price IS DISTINCT FROM lag(price) OVER (PARTITION BY listing_id ORDER BY seen, source_file_path) AS changed
    FROM sightings
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY listing_id ORDER BY seen, source_file_path)::INT AS version_no
    FROM marked
)
SELECT listing_id, version_no, price, count(*) AS sighting_count, min(seen) AS valid_from,
    lead(min(seen)) OVER versions AS valid_to, price - lag(price) OVER versions AS price_change
FROM numbered GROUP BY listing_id, version_no, price
WINDOW versions AS (PARTITION BY listing_id ORDER BY version_no)
