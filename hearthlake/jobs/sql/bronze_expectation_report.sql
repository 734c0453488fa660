WITH sources AS (
    SELECT source_name, count(file_path) AS files, count(*) FILTER (trim(content, ' ') = '') AS blank,
        unnest(['raw_json_not_empty', 'city_present', 'source_file_present', 'source_path_present',
            'ingestion_time_present']) AS expectation
    FROM source_registry LEFT JOIN ({{jobs/accepted_files}}) USING (source_name)
    GROUP BY source_name
)
SELECT source_name, expectation, files - if(expectation = 'raw_json_not_empty', blank, 0) AS passed_rows,
    files - passed_rows AS failed_rows
FROM sources
