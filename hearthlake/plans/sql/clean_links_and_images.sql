WITH given AS (
    SELECT
        source_file_path, listing_id, url, seo_url, image, all_image_paths
    FROM scraped_listings
), cleaned AS (
    SELECT source_file_path, listing_id, all_image_paths,
        {{plans/clean_text COLUMNS(* EXCLUDE (source_file_path, listing_id, all_image_paths))}}
    FROM given
)
SELECT source_file_path, listing_id,
    replace(COLUMNS(['url', 'seo_url', 'image']), ' ', ''),
    {{plans/first_occurrences all_image_paths}} AS all_image_paths
FROM cleaned
