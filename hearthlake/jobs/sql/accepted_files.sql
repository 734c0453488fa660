SELECT * FROM landed_files JOIN source_registry USING (source_name) WHERE file_path LIKE '%.json' AND content <> ''
