SELECT snapshot_date, city_name,
    {{jobs/price_statistics}}, {{jobs/area_statistics}}, {{jobs/listing_mix}},
    count(DISTINCT locality_name) AS locality_count, count(DISTINCT project_name) AS distinct_project_count,
    count(DISTINCT dev_id) AS distinct_developer_count, count(DISTINCT owner_id) AS distinct_seller_count,
    min(price) AS min_price, max(price) AS max_price,
    count(*) FILTER (property_type = 'Apartment') AS apartment_listing_count,
    count(*) FILTER (property_type = 'Villa') AS villa_listing_count,
    count(*) FILTER (property_type IN ('Residential House', 'Builder Floor Apartment')) AS house_or_builder_floor_count,
    count(*) FILTER (furnished_status = 'Furnished') AS furnished_listing_count,
    count(*) FILTER (furnished_status = 'Semi-furnished') AS semi_furnished_listing_count,
    count(*) FILTER (furnished_status = 'Unfurnished') AS unfurnished_listing_count,
    {{jobs/percent_where has_coordinates}} AS pct_with_coordinates,
    {{jobs/percent_where has_project}} AS pct_with_project_name
FROM ({{plans/master_rows}})
GROUP BY snapshot_date, city_name
