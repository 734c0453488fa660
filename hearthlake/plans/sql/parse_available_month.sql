WITH given AS (
    SELECT
        source_file_path, listing_id, available_from
    FROM scraped_listings
), cleaned AS (
    SELECT source_file_path, listing_id,
        {{plans/clean_text COLUMNS(* EXCLUDE (source_file_path, listing_id))}}
    FROM given
)
SELECT source_file_path, listing_id,
    {{plans/to_month available_from}} AS available_from
FROM cleaned
