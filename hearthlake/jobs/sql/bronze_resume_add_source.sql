SELECT file_path AS source_file_path, source_name, strlen(content) AS source_file_size,
    if(source_type <> 'rest_push' AND arrival_time < TIMESTAMPTZ '2024-04-01 00:00:00Z', 1, 2) AS loaded_in_run
FROM ({{jobs/accepted_files}})
