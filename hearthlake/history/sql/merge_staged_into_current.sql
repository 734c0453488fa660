WITH offers AS (
    SELECT *, false AS is_new FROM ({{plans/current_rows listing_history}})
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2024-07-01 00:00:00Z' AS validated_timestamp, true AS is_new
    FROM ({{plans/evaluated_rows}}) WHERE is_valid
)
SELECT listing_id,
    CASE WHEN bool_and(is_new) OVER listing THEN 'inserted' WHEN is_new THEN 'updated'
        WHEN bool_or(is_new) OVER listing THEN 'ignored' ELSE 'untouched' END AS action,
    source_file_path, modified_ts, price, max(price) FILTER (NOT is_new) OVER listing AS previous_price
FROM offers
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (listing ORDER BY {{plans/newest_first}}, is_new, price DESC) = 1
