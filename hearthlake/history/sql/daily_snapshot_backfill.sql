WITH dates AS (
    SELECT unnest(generate_series(DATE '2024-01-02', DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS snapshot_date
), snapshots AS (
    SELECT snapshot_date, {{plans/place_names}}, price, posted_date_raw
    FROM dates JOIN listing_history ON ingestion_time::DATE < snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY {{plans/newest_first}}) = 1
)
SELECT snapshot_date, city_name, count(*) AS listing_count, avg(price) AS avg_price,
    count(*) FILTER (snapshot_date - posted_date_raw::DATE > 30) AS stale_30d_count
FROM snapshots GROUP BY ALL
