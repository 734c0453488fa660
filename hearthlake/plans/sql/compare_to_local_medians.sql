SELECT listing_id, city_name, locality_name, property_type, bedrooms, price, price_per_sqft, COLUMNS('_median_')
FROM ({{plans/master_rows}})
