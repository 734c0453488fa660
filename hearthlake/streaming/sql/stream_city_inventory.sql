SELECT city_name, count(*) AS listing_count, sum(price)::BIGINT AS total_price,
    count(*) FILTER (lower(trim(user_type, ' ')) = 'owner') AS owner_listing_count
FROM ({{plans/market_listings}}) GROUP BY city_name
