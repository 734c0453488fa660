WITH sightings AS (
    SELECT source_city, listing_id, source_file_modification_time AS seen_at,
        seen_at - lag(seen_at) OVER (PARTITION BY source_city, listing_id ORDER BY seen_at) > INTERVAL 14 DAY AS is_back
    FROM listing_history
), numbered AS (
    SELECT *, count(*) FILTER (is_back) OVER (PARTITION BY source_city, listing_id ORDER BY seen_at) AS spell_no
    FROM sightings
), spells AS (
    SELECT source_city, (max(seen_at)::DATE - min(seen_at)::DATE)::INT AS days_seen,
        max(max(seen_at)) OVER (PARTITION BY source_city) - max(seen_at) > INTERVAL 14 DAY AS has_left
    FROM numbered GROUP BY source_city, listing_id, spell_no
), exits AS (
    SELECT source_city, days_on_market, count(*) AS at_risk_count,
        count(*) FILTER (days_seen = days_on_market AND has_left) AS left_count,
        count(*) FILTER (days_seen = days_on_market AND NOT has_left) AS still_listed_count
    FROM (SELECT DISTINCT source_city, days_seen AS days_on_market FROM spells) JOIN spells USING (source_city)
    WHERE days_seen >= days_on_market
    GROUP BY ALL
)
SELECT *,
    product(1 - left_count / at_risk_count) OVER (PARTITION BY source_city ORDER BY days_on_market) AS surviving_share
FROM exits
