WITH supply AS (
    SELECT city_name, price, date_trunc('month', available_from_date)::DATE AS supply_month
    FROM (SELECT city_name, price, {{plans/dates_and_age}} FROM ({{plans/market_listings}}))
    WHERE available_from_date >= DATE '2024-07-01'
), months AS (
    SELECT city_name,
        unnest(generate_series(DATE '2024-07-01', max(supply_month), INTERVAL 1 MONTH))::DATE AS supply_month
    FROM supply GROUP BY city_name
)
SELECT city_name, supply_month, count(price) AS listing_count, coalesce(sum(price), 0)::BIGINT AS total_price,
    sum(count(price)) OVER (PARTITION BY city_name ORDER BY supply_month)::BIGINT AS cumulative_count
FROM months LEFT JOIN supply USING (city_name, supply_month)
GROUP BY city_name, supply_month
