SELECT * EXCLUDE (
    locality_seo_name, sqft_price, min_price, max_price, covered_area_raw, additional_room,
    age_of_construction, water_status, power_status, posted_label, owner_name, company_name, contact_name,
    rera_validity, project_society_link, psm_address, psm_amenity_desc
)
FROM ({{plans/cleaned_rows}})
