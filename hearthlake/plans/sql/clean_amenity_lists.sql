WITH cleaned AS (
    SELECT source_file_path, listing_id, {{plans/clean_text COLUMNS('amenities')}} FROM scraped_listings
), lists AS (
    SELECT source_file_path, listing_id,
        list_filter({{plans/to_text_list COLUMNS('amenities')}}, lambda element: element IS NOT NULL)
    FROM cleaned
)
SELECT source_file_path, listing_id,
    {{plans/first_occurrences amenities}} AS amenities,
    {{plans/first_occurrences lux_amenities}} AS lux_amenities
FROM lists
