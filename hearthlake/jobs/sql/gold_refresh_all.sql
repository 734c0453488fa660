WITH stored AS (
    SELECT 'listing_master' AS table_name, 1 AS listing_count, snapshot_date FROM ({{jobs/gold_listing_master}})
    UNION ALL SELECT 'city_summary', listing_count, snapshot_date FROM ({{jobs/gold_city_summary}})
    UNION ALL SELECT 'locality_summary', listing_count, snapshot_date FROM ({{jobs/gold_locality_summary}})
    UNION ALL SELECT 'market_inventory', listing_count, snapshot_date FROM ({{jobs/gold_market_inventory}})
    UNION ALL SELECT 'price_benchmark', listing_count, snapshot_date FROM ({{jobs/gold_price_benchmark}})
    UNION ALL SELECT 'project_summary', listing_count, snapshot_date FROM ({{jobs/gold_project_summary}})
    UNION ALL SELECT 'freshness_summary', listing_count, snapshot_date FROM ({{jobs/gold_freshness_summary}})
    UNION ALL SELECT 'quality_coverage', listing_count, snapshot_date FROM ({{jobs/gold_quality_coverage}})
)
SELECT table_name, count(*) AS row_count, sum(listing_count)::BIGINT AS listing_total,
    min(snapshot_date) AS oldest_snapshot_date
FROM stored GROUP BY table_name
