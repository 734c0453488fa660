WITH measured AS (
    SELECT *, try_cast(replace(carpet_area_raw, ',', '') AS DOUBLE)
        * CASE regexp_replace(lower(carpet_area_unit), '[^a-z]', '', 'g')
            WHEN 'sqft' THEN 1 WHEN 'squarefeet' THEN 1 WHEN 'sqyrd' THEN 9 WHEN 'sqyd' THEN 9 WHEN 'sqm' THEN 10.7639
        END AS carpet_sqft
    FROM ({{plans/market_listings}}) WHERE rate IS NOT NULL
)
SELECT city_name, locality_name, count(*) AS listing_count,
    sum(carpet_sqft) / sum(covered_area_sqft) AS carpet_share,
    sum(price) / sum(covered_area_sqft) AS covered_rate, sum(price) / sum(carpet_sqft) AS carpet_rate
FROM measured
WHERE carpet_sqft / covered_area_sqft BETWEEN 0.4 AND 1
GROUP BY ALL
