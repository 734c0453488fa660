WITH given AS (
    SELECT
        source_file_path, listing_id, posted_date_raw, last_access_date_raw, last_contacted_date_raw
    FROM scraped_listings
), cleaned AS (
    SELECT source_file_path, listing_id,
        {{plans/clean_text COLUMNS(* EXCLUDE (source_file_path, listing_id))}}
    FROM given
)
SELECT source_file_path, listing_id,
    {{plans/to_instant COLUMNS(* EXCLUDE (source_file_path, listing_id))}}
FROM cleaned
