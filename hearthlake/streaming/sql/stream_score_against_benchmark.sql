WITH rates AS (SELECT * FROM ({{plans/market_listings}}) WHERE rate IS NOT NULL), localities AS (
    SELECT city_name, locality_name, quantile_disc(rate, 0.5) AS local_rate
    FROM rates WHERE locality_name <> 'Unknown Locality' GROUP BY ALL HAVING count(*) >= 5
), cities AS (
    SELECT city_name, quantile_disc(rate, 0.5) AS city_rate FROM rates GROUP BY ALL HAVING count(*) >= 5
), incoming AS ({{plans/evaluated_rows}})
SELECT source_file_path, listing_id, rate AS price_per_sqft, coalesce(local_rate, city_rate) AS benchmark_rate,
    CASE WHEN local_rate > 0 THEN 'locality' WHEN city_rate > 0 THEN 'city' ELSE 'none' END AS benchmark_level,
    CASE WHEN rate::DECIMAL(12, 2) < 0.8 * benchmark_rate::DECIMAL(12, 2) THEN 'below'
        WHEN rate::DECIMAL(12, 2) > 1.2 * benchmark_rate::DECIMAL(12, 2) THEN 'above'
        WHEN benchmark_rate > 0 THEN 'near' END AS verdict
FROM ({{plans/rated_rows incoming}})
    LEFT JOIN localities USING (city_name, locality_name) LEFT JOIN cities USING (city_name)
WHERE is_valid AND rate IS NOT NULL
