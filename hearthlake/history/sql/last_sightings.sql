SELECT *, date_trunc($1, source_file_modification_time)::DATE AS period FROM listing_history
QUALIFY row_number() OVER (
    PARTITION BY listing_id, period ORDER BY source_file_modification_time DESC, source_file_path DESC
) = 1
