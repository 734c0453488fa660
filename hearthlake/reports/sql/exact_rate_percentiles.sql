SELECT city_name, len(rates) AS rate_count,
    rates[ceil(10 * len(rates) / 100)::BIGINT] AS p10_rate,
    rates[ceil(25 * len(rates) / 100)::BIGINT] AS p25_rate,
    rates[ceil(50 * len(rates) / 100)::BIGINT] AS p50_rate,
    rates[ceil(75 * len(rates) / 100)::BIGINT] AS p75_rate,
    rates[ceil(90 * len(rates) / 100)::BIGINT] AS p90_rate
FROM (
    SELECT city_name, list(rate ORDER BY rate) AS rates
    FROM ({{plans/market_listings}}) WHERE rate IS NOT NULL GROUP BY city_name
)
