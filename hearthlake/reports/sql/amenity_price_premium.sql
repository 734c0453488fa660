WITH listings AS (
    SELECT city_name, rate, list_distinct(coalesce(amenities, []) || coalesce(lux_amenities, [])) AS features
    FROM ({{plans/market_listings}}) WHERE rate IS NOT NULL
), offered AS (
    SELECT DISTINCT city_name, unnest(features) AS amenity FROM listings
)
SELECT city_name, amenity,
    count(*) FILTER (amenity IN features) AS with_count, count(*) - with_count AS without_count,
    avg(rate) FILTER (amenity IN features) AS avg_rate_with,
    avg(rate) FILTER (amenity NOT IN features) AS avg_rate_without,
    avg_rate_with / avg_rate_without AS rate_ratio
FROM offered JOIN listings USING (city_name)
WHERE amenity <> ''
GROUP BY city_name, amenity
