SELECT snapshot_date, city_name, locality_name,
    {{jobs/price_statistics}}, {{jobs/area_statistics}},
    count(DISTINCT project_name) AS distinct_project_count,
    count(DISTINCT dev_id) AS distinct_developer_count, count(DISTINCT owner_id) AS distinct_seller_count,
    quantile_disc(price, 0.25) AS p25_price, quantile_disc(price, 0.75) AS p75_price,
    min(price) AS min_price, max(price) AS max_price,
    {{jobs/share_where is_owner_listing}} AS owner_share,
    {{jobs/share_where is_broker_listing}} AS broker_share,
    {{jobs/share_where is_builder_listing}} AS builder_share,
    {{jobs/share_where possession_category = 'Ready to Move'}} AS ready_to_move_share,
    {{jobs/share_where possession_category = 'Under Construction'}} AS under_construction_share,
    {{jobs/share_where property_type = 'Apartment'}} AS apartment_share,
    {{jobs/share_where property_type = 'Villa'}} AS villa_share,
    {{jobs/share_where furnished_status = 'Furnished'}} AS furnished_share,
    {{jobs/percent_where has_coordinates}} AS pct_with_coordinates,
    {{jobs/percent_where has_project}} AS pct_with_project_name
FROM ({{plans/master_rows}})
GROUP BY snapshot_date, city_name, locality_name
