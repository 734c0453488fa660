modified_ts DESC NULLS LAST, ingestion_time DESC, validated_timestamp DESC, enc_id DESC NULLS LAST,
source_file_path DESC
