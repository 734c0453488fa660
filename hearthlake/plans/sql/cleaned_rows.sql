WITH cleaned AS (
    SELECT {{plans/verbatim_columns}}, {{plans/clean_text COLUMNS(* EXCLUDE ({{plans/verbatim_columns}}))}}
    FROM scraped_listings
), converted AS (
    SELECT * REPLACE (
        {{plans/to_integer listing_id}} AS listing_id,
        {{plans/to_integer bedrooms}} AS bedrooms,
        {{plans/to_integer bathrooms}} AS bathrooms,
        {{plans/to_integer balconies}} AS balconies,
        {{plans/to_integer floor_no}} AS floor_no,
        {{plans/to_integer total_floors}} AS total_floors,
        {{plans/to_integer owner_id}} AS owner_id,
        {{plans/to_integer dev_id}} AS dev_id,
        {{plans/to_integer psm_id}} AS psm_id,
        {{plans/to_instant posted_date_raw}} AS posted_date_raw,
        {{plans/to_instant last_access_date_raw}} AS last_access_date_raw,
        {{plans/to_instant last_contacted_date_raw}} AS last_contacted_date_raw,
        {{plans/to_month available_from}} AS available_from,
        list_filter({{plans/to_text_list amenities}}, lambda element: element IS NOT NULL) AS amenities,
        list_filter({{plans/to_text_list lux_amenities}}, lambda element: element IS NOT NULL) AS lux_amenities,
        replace(url, ' ', '') AS url,
        replace(seo_url, ' ', '') AS seo_url,
        replace(image, ' ', '') AS image,
        replace(address_google, ' ,', ',') AS address_google,
        replace(address_full, ' ,', ',') AS address_full,
        replace(landmark, ' ,', ',') AS landmark,
        {{plans/without_line_break_tags property_title}} AS property_title,
        {{plans/without_line_break_tags auto_desc}} AS auto_desc,
        {{plans/without_line_break_tags seo_desc}} AS seo_desc,
        {{plans/without_line_break_tags detail_desc}} AS detail_desc,
        {{plans/title_case property_type}} AS property_type,
        {{plans/title_case furnished_status}} AS furnished_status,
        {{plans/title_case transaction_type}} AS transaction_type,
        {{plans/title_case transaction_category}} AS transaction_category,
        {{plans/title_case ownership_type}} AS ownership_type,
        {{plans/title_case user_type}} AS user_type,
        {{plans/title_case facing}} AS facing,
        {{plans/title_case flooring_type}} AS flooring_type
    ), {{plans/to_edit_time modified_date_raw}} AS modified_ts
    FROM cleaned
)
SELECT * REPLACE (
    {{plans/first_occurrences all_image_paths}} AS all_image_paths,
    {{plans/first_occurrences amenities}} AS amenities,
    {{plans/first_occurrences lux_amenities}} AS lux_amenities
)
FROM converted
