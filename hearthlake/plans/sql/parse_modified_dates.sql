SELECT source_file_path, listing_id, modified_date_raw, {{plans/to_edit_time cleaned}} AS modified_ts
FROM (SELECT *, {{plans/clean_text modified_date_raw}} AS cleaned FROM scraped_listings)
