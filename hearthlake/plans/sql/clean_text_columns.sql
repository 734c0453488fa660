SELECT {{plans/clean_text COLUMNS(*)}}
FROM (SELECT * EXCLUDE ({{plans/verbatim_columns}}) FROM scraped_listings)
