SELECT source_name, (source_file_modification_time::DATE - days_back::INT)::TIMESTAMPTZ AS window_start,
    window_start + INTERVAL 168 HOUR AS window_end, count(*) AS row_count,
    count(*) - count(listing_id) AS missing_id_rows, count(DISTINCT source_file_path) AS file_count
FROM (SELECT *, unnest(range(7)) AS days_back FROM scraped_listings)
GROUP BY 1, 2
