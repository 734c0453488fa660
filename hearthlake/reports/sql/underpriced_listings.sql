SELECT listing_id, city_name, locality_name, rate AS price_per_sqft,
    quantile_disc(rate, 0.5) OVER segment AS segment_median_rate, count(*) OVER segment AS segment_rate_count,
    100 * (1 - rate / segment_median_rate) AS discount_pct
FROM ({{plans/market_listings}})
WHERE rate IS NOT NULL AND locality_name <> 'Unknown Locality'
WINDOW segment AS (PARTITION BY city_name, locality_name, property_type, bedrooms)
QUALIFY segment_rate_count >= 5 AND rate::DECIMAL(12, 2) <= 0.8 * segment_median_rate::DECIMAL(12, 2)
