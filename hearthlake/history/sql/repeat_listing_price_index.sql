WITH kept AS ({{history/last_sightings 'month'}}), months AS (
    SELECT source_city, later.period AS index_month, count(*) AS pair_count,
        count(*) FILTER (later.price < earlier.price) AS cut_count,
        count(*) FILTER (later.price > earlier.price) AS rise_count,
        geomean(later.price / earlier.price) AS monthly_ratio
    FROM kept later JOIN kept earlier USING (listing_id, source_city)
    WHERE later.period = earlier.period + INTERVAL 1 MONTH AND later.price > 0 AND earlier.price > 0
    GROUP BY 1, 2
)
SELECT *, 100 * product(monthly_ratio) OVER (PARTITION BY source_city ORDER BY index_month) AS price_index FROM months
