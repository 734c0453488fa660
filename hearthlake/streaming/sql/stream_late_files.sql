WITH marked AS (
    SELECT source_name, ingestion_time, source_file_path, source_file_modification_time AS seen,
        max(seen) OVER (
            PARTITION BY source_name ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_water_mark
    FROM scraped_listings
)
SELECT source_name, ingestion_time, source_file_path, high_water_mark, count(*) AS late_rows,
    (epoch_us(high_water_mark) - epoch_us(min(seen))) // 1000000 AS seconds_behind
FROM marked WHERE seen + INTERVAL 24 HOUR < high_water_mark
GROUP BY 1, 2, 3, 4
