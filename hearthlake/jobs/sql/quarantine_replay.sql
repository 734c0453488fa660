SELECT source_file_path, listing_id, failed_expectations AS old_failures,
    list_filter(
        failed_expectations, lambda rule: rule <> 'has_images' AND NOT (rule = 'bedrooms_valid' AND bedrooms IS NULL)
    ) AS new_failures,
    len(new_failures) = 0 AS released
FROM ({{plans/evaluated_rows}})
WHERE NOT is_valid
