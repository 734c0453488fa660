SELECT payload_key, json_type, declared_type IS NOT NULL AS is_declared, count(*) AS occurrences,
    count(DISTINCT file_path) AS file_count, min(modified_time) AS first_seen, max(modified_time) AS last_seen
FROM ({{audits/payload_fields}})
GROUP BY ALL
