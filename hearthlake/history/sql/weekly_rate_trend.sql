WITH kept AS ({{history/last_sightings 'week'}}), weeks AS (
    SELECT source_city, period AS week_start, count(*) AS listing_count, quantile_disc(rate, 0.5) AS median_rate
    FROM ({{plans/rated_rows kept}}) WHERE rate IS NOT NULL GROUP BY ALL
)
SELECT this.*,
    this.median_rate / max(past.median_rate) FILTER (this.week_start - past.week_start = 7) AS weekly_ratio,
    avg(past.median_rate) AS moving_avg_rate
FROM weeks this JOIN weeks past
    ON past.source_city = this.source_city AND this.week_start - past.week_start BETWEEN 0 AND 21
GROUP BY 1, 2, 3, 4
