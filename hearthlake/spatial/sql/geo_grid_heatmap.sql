SELECT cells_per_degree,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    count(*) AS listing_count, quantile_disc(price, 0.5) AS median_price, avg(rate) AS avg_price_per_sqft
FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM ({{plans/market_listings}}))
WHERE {{plans/usable_position}}
GROUP BY ALL
