WITH rates AS (
    SELECT city_name, locality_name, rate, quantile_disc(rate, 0.5) OVER (PARTITION BY city_name) AS city_median_rate
    FROM ({{plans/market_listings}}) WHERE rate IS NOT NULL
)
SELECT city_name, locality_name, count(*) AS rate_count, quantile_disc(rate, 0.5) AS median_rate, city_median_rate,
    100 * (median_rate - city_median_rate) / city_median_rate AS premium_pct,
    rank() OVER (PARTITION BY city_name ORDER BY median_rate DESC)::INT AS rate_rank
FROM rates WHERE locality_name <> 'Unknown Locality'
GROUP BY city_name, locality_name, city_median_rate
HAVING count(*) >= 5
