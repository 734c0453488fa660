WITH coverage AS (
    SELECT snapshot_date, city_name, locality_name, count(*) AS listing_count,
        {{jobs/percent_where has_coordinates}} AS pct_with_coordinates,
        {{jobs/percent_where has_images}} AS pct_with_images,
        {{jobs/percent_where has_project}} AS pct_with_project_name,
        {{jobs/percent_where has_developer}} AS pct_with_developer_name,
        {{jobs/percent_where has_landmark}} AS pct_with_landmark,
        {{jobs/percent_where has_description}} AS pct_with_description,
        {{jobs/percent_where amenity_count > 0}} AS pct_with_amenities,
        {{jobs/percent_where lux_amenity_count > 0}} AS pct_with_lux_amenities,
        {{jobs/percent_where floor_no IS NOT NULL AND total_floors IS NOT NULL}} AS pct_with_floor_info,
        {{jobs/percent_where bathrooms IS NOT NULL}} AS pct_with_bathrooms,
        {{jobs/percent_where covered_area_sqft IS NOT NULL}} AS pct_with_covered_area,
        {{jobs/percent_where carpet_area_sqft IS NOT NULL}} AS pct_with_carpet_area,
        {{jobs/percent_where trim(owner_name, ' ') <> ''}} AS pct_with_owner_name,
        {{jobs/percent_where trim(company_name, ' ') <> ''}} AS pct_with_company_name,
        {{jobs/percent_where NOT is_ppsf_outlier}} AS pct_usable_for_ppsf_benchmark
    FROM ({{plans/master_rows}})
    GROUP BY snapshot_date, city_name, locality_name
)
SELECT *, {{plans/two_decimals list_avg([*COLUMNS('^pct_')])}} AS quality_score,
    CASE WHEN quality_score < 65 THEN 'Low' WHEN quality_score < 85 THEN 'Medium' ELSE 'High' END AS quality_band
FROM coverage
