WITH named AS (
    SELECT * REPLACE (
        {{plans/place_names}},
        trim(project_name, ' ') AS project_name, trim(dev_name, ' ') AS dev_name,
        trim(property_type, ' ') AS property_type, trim(user_type, ' ') AS user_type
    )
    FROM ({{plans/current_rows listing_history}})
), enriched AS (
    SELECT source_file_path, listing_id, city_name, locality_name, price, covered_area_sqft, property_type,
        bedrooms, bathrooms, floor_no, total_floors, furnished_status, user_type, owner_id, owner_name,
        company_name, dev_id, dev_name, project_name,
        ingestion_time AS ingestion_ts, validated_timestamp AS validated_ts, modified_ts AS modified_ts_clean,
        {{plans/price_rates}}, {{plans/presence_flags}}, {{plans/dates_and_age}}, {{plans/buckets}}
    FROM named
), compared AS (
    SELECT *,
        quantile_disc(price, 0.5) OVER locality AS locality_median_price,
        quantile_disc(benchmark_price_per_sqft, 0.5) OVER locality AS locality_median_price_per_sqft,
        quantile_disc(price, 0.5) OVER segment AS segment_median_price,
        quantile_disc(benchmark_price_per_sqft, 0.5) OVER segment AS segment_median_price_per_sqft
    FROM enriched
    WINDOW locality AS (PARTITION BY city_name, locality_name),
        segment AS (PARTITION BY city_name, locality_name, property_type, bedrooms)
)
SELECT *,
    {{plans/two_decimals 100 * price / locality_median_price - 100}} AS price_vs_locality_median_pct,
    {{plans/two_decimals 100 * price_per_sqft / locality_median_price_per_sqft - 100}} AS ppsf_vs_locality_median_pct
FROM compared
