WITH files AS (
    SELECT *, CASE WHEN file_path IN (SELECT file_path FROM ({{jobs/accepted_files}}))
        THEN if(arrival_time < TIMESTAMPTZ '2024-04-01', 1, 2) END AS loaded_in_run
    FROM landed_files
)
SELECT file_path,
    if(loaded_in_run = 1 AND modified_time < TIMESTAMPTZ '2024-03-25', 'archive', 'landing') AS location,
    strlen(content) AS size_bytes, (loaded_in_run IS NOT NULL)::BIGINT AS stored_rows, loaded_in_run
FROM files
