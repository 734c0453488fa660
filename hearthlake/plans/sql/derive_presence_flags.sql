SELECT source_file_path, listing_id, {{plans/place_names}}, {{plans/presence_flags}} FROM staged_listings
