SELECT snapshot_date, city_name, locality_name, project_name, dev_id, dev_name,
    {{jobs/price_statistics}}, {{jobs/area_statistics}}, {{jobs/listing_mix}},
    count(DISTINCT owner_id) AS distinct_seller_count, count(DISTINCT property_type) AS property_type_count,
    count(DISTINCT bedrooms) AS bedroom_config_count, min(price) AS min_price, max(price) AS max_price,
    {{jobs/percent_where has_coordinates}} AS pct_with_coordinates
FROM ({{plans/master_rows}})
WHERE has_project
GROUP BY snapshot_date, city_name, locality_name, project_name, dev_id, dev_name
