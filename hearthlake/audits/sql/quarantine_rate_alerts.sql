WITH days AS (
    SELECT source_name, ingestion_time::DATE AS load_date, count(*) AS row_count,
        count(*) FILTER (NOT is_valid) AS quarantined_rows
    FROM ({{plans/evaluated_rows}}) GROUP BY ALL
)
SELECT today.*, today.quarantined_rows / today.row_count AS quarantine_rate,
    sum(past.quarantined_rows) / sum(past.row_count) AS baseline_rate,
    coalesce(today.row_count >= 10
        AND today.quarantined_rows * sum(past.row_count) > 2 * sum(past.quarantined_rows) * today.row_count, false
    ) AS is_alert
FROM days today LEFT JOIN days past
    ON past.source_name = today.source_name AND today.load_date - past.load_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4
