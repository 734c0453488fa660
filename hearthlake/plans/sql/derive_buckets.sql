SELECT source_file_path, listing_id, {{plans/buckets}} FROM staged_listings
