SELECT snapshot_date, city_name, locality_name, count(*) AS listing_count,
    count(*) FILTER (listing_age_days <= 7) AS new_last_7d_count,
    count(*) FILTER (listing_age_days <= 30) AS new_last_30d_count,
    count(*) FILTER (days_since_modified <= 7) AS modified_last_7d_count,
    count(*) FILTER (days_since_modified <= 30) AS modified_last_30d_count,
    count(*) FILTER (listing_age_days > 30) AS stale_30d_count,
    count(*) FILTER (listing_age_days > 60) AS stale_60d_count,
    count(*) FILTER (listing_age_days > 90) AS stale_90d_count,
    {{plans/two_decimals avg(listing_age_days)}} AS avg_listing_age_days,
    quantile_disc(listing_age_days, 0.5) AS median_listing_age_days,
    quantile_disc(days_since_modified, 0.5) AS median_days_since_modified,
    {{jobs/share_where listing_age_days <= 30}} AS new_30d_share,
    {{jobs/share_where listing_age_days > 60}} AS stale_60d_share,
    {{jobs/share_where listing_age_days > 90}} AS stale_90d_share
FROM ({{plans/master_rows}})
GROUP BY snapshot_date, city_name, locality_name
