SELECT source_file_path, listing_id, {{plans/dates_and_age}} FROM staged_listings
