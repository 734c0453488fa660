WITH compared AS (
    SELECT *, CASE
        WHEN count(rate) OVER locality >= 5 AND locality_name <> 'Unknown Locality'
            THEN quantile_disc(rate, 0.5) OVER locality
        WHEN count(rate) OVER city >= 5 THEN quantile_disc(rate, 0.5) OVER city END AS benchmark_rate,
        CASE WHEN count(rate) OVER kind >= 5
            THEN quantile_disc(covered_area_sqft, 0.5) FILTER (rate IS NOT NULL) OVER kind END AS usual_area
    FROM ({{plans/market_listings}})
    WINDOW city AS (PARTITION BY city_name), locality AS (PARTITION BY city_name, locality_name),
        kind AS (PARTITION BY property_type, bedrooms)
)
SELECT listing_id, city_name, locality_name, price, covered_area_sqft, benchmark_rate,
    price / covered_area_sqft / benchmark_rate AS times_benchmark,
    CASE WHEN sqft_price / benchmark_rate BETWEEN 0.5 AND 2 THEN 'covered_area_sqft'
        WHEN covered_area_sqft / usual_area BETWEEN 0.5 AND 2 THEN 'price'
        WHEN price / benchmark_rate / usual_area BETWEEN 0.5 AND 2 THEN 'covered_area_sqft'
        ELSE 'unknown' END AS suspect_column,
    floor(0.5 + CASE WHEN sqft_price / benchmark_rate BETWEEN 0.5 AND 2 THEN price / sqft_price
        WHEN suspect_column = 'price' THEN benchmark_rate * covered_area_sqft
        WHEN suspect_column = 'covered_area_sqft' THEN price / benchmark_rate END)::BIGINT AS likely_value
FROM compared
WHERE covered_area_sqft > 0 AND times_benchmark NOT BETWEEN 0.25 AND 4
