SELECT *, list_filter([
    CASE WHEN listing_id IS NULL THEN 'listing_id_exists' END,
    CASE WHEN listing_id IS NULL OR listing_id <= 0 THEN 'listing_id_positive' END,
    CASE WHEN price IS NULL OR price < 500000 OR price > 1000000000 THEN 'price_reasonable' END,
    CASE WHEN covered_area_sqft < 100 THEN 'covered_area_valid' END,
    CASE WHEN bedrooms IS NULL OR bedrooms < 1 OR bedrooms > 10 THEN 'bedrooms_valid' END,
    CASE WHEN bathrooms < 1 OR bathrooms > 10 THEN 'bathrooms_valid' END,
    CASE WHEN floor_no > total_floors THEN 'floor_within_building' END,
    CASE WHEN property_title IS NULL OR length(trim(property_title, ' ')) < 15 THEN 'title_length' END,
    CASE WHEN url IS NULL OR NOT (url LIKE 'http%' OR url[1] BETWEEN '0' AND '9') THEN 'url_valid' END,
    CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates_valid_if_present' END,
    CASE WHEN image_count IS NULL OR image_count <= 0 THEN 'has_images' END
], lambda rule: rule IS NOT NULL) AS failed_expectations,
    len(failed_expectations)::INT AS failed_expectation_count,
    failed_expectation_count = 0 AS is_valid
FROM staged_listings
