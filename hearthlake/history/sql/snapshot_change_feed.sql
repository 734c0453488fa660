WITH earlier AS (SELECT * FROM listing_history WHERE ingestion_time < TIMESTAMPTZ '2024-04-01 00:00:00Z')
SELECT listing_id, if(old.listing_id IS NULL, 'insert', 'update') AS change_type,
    list_filter([
        CASE WHEN old.price IS DISTINCT FROM new.price THEN 'price' END,
        CASE WHEN old.covered_area_sqft IS DISTINCT FROM new.covered_area_sqft THEN 'covered_area_sqft' END,
        CASE WHEN old.city_name IS DISTINCT FROM new.city_name THEN 'city_name' END,
        CASE WHEN old.locality_name IS DISTINCT FROM new.locality_name THEN 'locality_name' END,
        CASE WHEN old.possession_status IS DISTINCT FROM new.possession_status THEN 'possession_status' END,
        CASE WHEN old.owner_id IS DISTINCT FROM new.owner_id THEN 'owner_id' END,
        CASE WHEN old.amenities IS DISTINCT FROM new.amenities THEN 'amenities' END,
        CASE WHEN old.all_image_paths IS DISTINCT FROM new.all_image_paths THEN 'all_image_paths' END
    ], lambda name: name IS NOT NULL AND old.listing_id IS NOT NULL) AS changed_columns,
    old.price AS old_price, new.price AS new_price
FROM ({{plans/current_rows listing_history}}) new LEFT JOIN ({{plans/current_rows earlier}}) old USING (listing_id)
WHERE change_type = 'insert' OR len(changed_columns) > 0
