SELECT city_name, bedroom_bucket, count(*) AS listing_count,
    count(*) FILTER (price_bucket = '<50L') AS price_under_50l,
    count(*) FILTER (price_bucket = '50L-1Cr') AS price_50l_1cr,
    count(*) FILTER (price_bucket = '1Cr-2Cr') AS price_1cr_2cr,
    count(*) FILTER (price_bucket = '2Cr-5Cr') AS price_2cr_5cr,
    count(*) FILTER (price_bucket = '5Cr-10Cr') AS price_5cr_10cr,
    count(*) FILTER (price_bucket = '10Cr+') AS price_10cr_up,
    count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS city_share
FROM (SELECT city_name, {{plans/buckets}} FROM ({{plans/market_listings}}))
GROUP BY city_name, bedroom_bucket
