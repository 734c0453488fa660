SELECT source_file_path, listing_id, {{plans/price_rates}} FROM staged_listings
