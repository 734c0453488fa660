SELECT snapshot_date, city_name, locality_name, property_type, bedrooms, bedroom_bucket,
    {{jobs/price_statistics}}, {{jobs/area_statistics}}, {{jobs/listing_mix}}, {{jobs/confidence}},
    count(DISTINCT owner_id) AS distinct_seller_count, count(DISTINCT project_name) AS distinct_project_count
FROM ({{plans/master_rows}})
GROUP BY snapshot_date, city_name, locality_name, property_type, bedrooms, bedroom_bucket
