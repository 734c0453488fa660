DATE '2024-07-01' AS snapshot_date,
{{plans/to_month possession_status}} AS possession_month,
CASE WHEN lower(possession_status) IN ('ready to move', 'ready-to-move') THEN 'Ready to Move'
    WHEN lower(possession_status) IN ('under construction', 'under-construction') OR possession_month IS NOT NULL
    THEN 'Under Construction' ELSE 'Unknown' END AS possession_category,
posted_date_raw::DATE AS posted_date,
coalesce(available_from, possession_month) AS available_from_date,
(snapshot_date - posted_date)::INT AS listing_age_days,
(snapshot_date - coalesce(modified_ts, source_file_modification_time)::DATE)::INT AS days_since_modified,
listing_age_days > 30 AS is_stale_30d,
listing_age_days > 60 AS is_stale_60d,
listing_age_days > 90 AS is_stale_90d
