WITH listings AS (SELECT * FROM ({{plans/market_listings}}) WHERE dev_id IS NOT NULL), names AS (
    SELECT city_name, dev_id, trim(dev_name, ' ') AS name FROM listings WHERE name <> '' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY city_name, dev_id ORDER BY count(*) DESC, name) = 1
)
SELECT city_name, dev_id, name AS dev_name, count(*) AS listing_count, count(DISTINCT psm_id) AS project_count,
    avg(rate) AS avg_price_per_sqft, count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS market_share,
    rank() OVER (PARTITION BY city_name ORDER BY count(*) DESC)::INT AS supply_rank
FROM listings LEFT JOIN names USING (city_name, dev_id)
GROUP BY city_name, dev_id, name
