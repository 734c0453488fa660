SELECT CASE grouping(city_name, property_type) WHEN 0 THEN 'city_type' WHEN 1 THEN 'city' WHEN 2 THEN 'type'
        ELSE 'total' END AS group_level,
    city_name, property_type, count(*) AS listing_count, count(DISTINCT owner_id) AS seller_count,
    sum(price)::BIGINT AS total_price, avg(price) AS avg_price, avg(rate) AS avg_price_per_sqft
FROM ({{plans/market_listings}})
GROUP BY CUBE (city_name, property_type)
HAVING count(*) > 0
