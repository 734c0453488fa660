WITH unfinished AS (
    SELECT city_name, psm_id, price, {{plans/dates_and_age}}, last_day({{plans/to_month rera_validity}}) AS permit_end,
        count(*) OVER (PARTITION BY psm_id, city_name) AS same_spelling
    FROM ({{plans/market_listings}})
    WHERE psm_id IS NOT NULL AND possession_category = 'Under Construction'
)
SELECT psm_id, first(city_name ORDER BY city_name = 'Unknown City', same_spelling DESC, city_name) AS city_name,
    count(*) AS unfinished_count,
    count(*) FILTER (permit_end IS NULL) AS no_permit_count,
    count(*) FILTER (permit_end < snapshot_date) AS expired_count,
    count(*) FILTER (permit_end >= snapshot_date AND permit_end < available_from_date) AS expires_early_count,
    coalesce(sum(price) FILTER (permit_end < snapshot_date OR permit_end < available_from_date), 0)::BIGINT
        AS exposed_price,
    min(permit_end) AS first_permit_end, max(available_from_date) AS last_handover
FROM unfinished
GROUP BY ALL
