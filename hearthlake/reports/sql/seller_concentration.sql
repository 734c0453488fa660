WITH sellers AS (
    SELECT city_name, locality_name, owner_id, count(*) AS listings,
        count(*) / sum(count(*)) OVER (PARTITION BY city_name, locality_name) AS share,
        row_number() OVER (PARTITION BY city_name, locality_name ORDER BY count(*) DESC, owner_id) AS place
    FROM ({{plans/market_listings}}) WHERE owner_id IS NOT NULL
    GROUP BY city_name, locality_name, owner_id
)
SELECT city_name, locality_name, sum(listings)::BIGINT AS listing_count, count(*) AS seller_count,
    arg_min(owner_id, place) AS top_seller_id, sum(share) FILTER (place <= 5) AS top5_share,
    sum(share * share) AS concentration_index
FROM sellers GROUP BY ALL
