WITH given AS (
    SELECT
        source_file_path, listing_id, property_type, furnished_status, transaction_type, transaction_category,
        ownership_type, user_type, facing, flooring_type
    FROM scraped_listings
), cleaned AS (
    SELECT source_file_path, listing_id,
        {{plans/clean_text COLUMNS(* EXCLUDE (source_file_path, listing_id))}}
    FROM given
)
SELECT source_file_path, listing_id,
    {{plans/title_case COLUMNS(* EXCLUDE (source_file_path, listing_id))}}
FROM cleaned
