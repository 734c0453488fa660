SELECT source_file_path, listing_id, failed_expectations, failed_expectation_count, is_valid
FROM ({{plans/evaluated_rows}})
