WITH master AS ({{plans/master_rows}}), segments AS (
    SELECT snapshot_date, city_name, locality_name, property_type, bedrooms, bedroom_bucket,
        {{jobs/price_statistics}}, {{jobs/confidence}},
        {{plans/two_decimals stddev_samp(price)}} AS stddev_price, min(price) AS min_price, max(price) AS max_price,
        quantile_disc(benchmark_price_per_sqft, 0.1) AS p10_price_per_sqft,
        quantile_disc(benchmark_price_per_sqft, 0.25) AS p25_price_per_sqft,
        quantile_disc(benchmark_price_per_sqft, 0.75) AS p75_price_per_sqft,
        quantile_disc(benchmark_price_per_sqft, 0.9) AS p90_price_per_sqft
    FROM master
    GROUP BY snapshot_date, city_name, locality_name, property_type, bedrooms, bedroom_bucket
), cities AS (
    SELECT city_name, property_type, bedrooms, quantile_disc(benchmark_price_per_sqft, 0.5) AS city_rate
    FROM master GROUP BY ALL
)
SELECT segments.*, city_rate AS city_median_ppsf_for_same_segment,
    {{plans/two_decimals 100 * median_price_per_sqft / city_rate - 100}} AS locality_ppsf_premium_vs_city_pct,
    {{plans/four_decimals (p75_price_per_sqft - p25_price_per_sqft) / median_price_per_sqft}} AS price_dispersion_index
FROM segments LEFT JOIN cities USING (city_name, property_type, bedrooms)
