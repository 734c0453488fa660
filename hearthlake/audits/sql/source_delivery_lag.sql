SELECT source_name, date_trunc('week', arrival_time)::DATE AS week_start, count(*) AS file_count,
    quantile_disc(lag_seconds, 0.5) AS median_lag_seconds, quantile_disc(lag_seconds, 0.95) AS p95_lag_seconds,
    max(lag_seconds) AS max_lag_seconds
FROM (SELECT *, date_diff('second', modified_time, arrival_time) AS lag_seconds FROM landed_files)
WHERE file_path LIKE '%.json'
GROUP BY ALL
