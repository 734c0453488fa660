WITH given AS (
    SELECT
        source_file_path, listing_id, bedrooms, bathrooms, balconies, floor_no, total_floors, owner_id,
        dev_id, psm_id
    FROM scraped_listings
), cleaned AS (
    SELECT source_file_path,
        {{plans/clean_text COLUMNS(* EXCLUDE (source_file_path))}}
    FROM given
)
SELECT source_file_path,
    {{plans/to_integer COLUMNS(* EXCLUDE (source_file_path))}}
FROM cleaned
