WITH given AS (
    SELECT
        source_file_path, listing_id, address_google, address_full, landmark, property_title, auto_desc,
        seo_desc, detail_desc
    FROM scraped_listings
), cleaned AS (
    SELECT source_file_path, listing_id,
        {{plans/clean_text COLUMNS(* EXCLUDE (source_file_path, listing_id))}}
    FROM given
)
SELECT source_file_path, listing_id,
    replace(COLUMNS('address|landmark'), ' ,', ','),
    {{plans/without_line_break_tags COLUMNS('title|desc')}}
FROM cleaned
