count(*) AS listing_count,
{{plans/two_decimals avg(price)}} AS avg_price,
quantile_disc(price, 0.5) AS median_price,
{{plans/two_decimals favg(benchmark_price_per_sqft)}} AS avg_price_per_sqft,
quantile_disc(benchmark_price_per_sqft, 0.5) AS median_price_per_sqft
