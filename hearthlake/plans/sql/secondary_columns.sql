    seo_url, locality_seo_name, address_full, price_display, min_price, max_price, covered_area_raw,
    additional_room, flooring_type, transaction_category, age_of_construction, water_status, power_status,
    posted_label, last_access_date_raw, last_contacted_date_raw, contact_name, rera_validity,
    project_society_link, psm_address, psm_amenity_desc
