SELECT city_name, row_number() OVER (PARTITION BY city_name ORDER BY rate, listing_id)::INT AS result_no,
    listing_id, locality_name, bedrooms, price, rate AS price_per_sqft,
    count(*) OVER (PARTITION BY city_name) AS match_count
FROM ({{plans/market_listings}})
WHERE rate IS NOT NULL AND bedrooms IN (2, 3) AND price <= 20000000
    AND lower(possession_status) IN ('ready to move', 'ready-to-move') AND list_has_all(amenities, ['Lift', 'Security'])
QUALIFY result_no <= 25
