    source_file_size, source_file_modification_time, ingestion_time, locality_id, latitude, longitude,
    landmark_details, price, price_display, sqft_price, min_price, max_price, covered_area_sqft, image_count,
    all_image_paths, psm_amenity_desc
