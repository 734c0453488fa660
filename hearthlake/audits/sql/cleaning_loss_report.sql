WITH cells AS (
    SELECT source_file_modification_time, column_name, given, {{plans/clean_text given}} AS cleaned
    FROM scraped_listings UNPIVOT INCLUDE NULLS (given FOR column_name IN (
        listing_id, bedrooms, bathrooms, balconies, floor_no, total_floors, owner_id, dev_id, psm_id,
        posted_date_raw, last_access_date_raw, last_contacted_date_raw, available_from, modified_date_raw
    ))
), outcomes AS (
    SELECT *, cleaned IS NOT NULL AND CASE
        WHEN column_name = 'modified_date_raw' THEN {{plans/to_edit_time cleaned}} IS NULL
        WHEN column_name = 'available_from' THEN {{plans/to_month cleaned}} IS NULL
        WHEN column_name LIKE '%date_raw' THEN {{plans/to_instant cleaned}} IS NULL
        ELSE {{plans/to_integer cleaned}} IS NULL END AS lost
    FROM cells
), commonest AS (
    SELECT column_name, cleaned AS top_lost_value, count(*) AS copies FROM outcomes WHERE lost GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY copies DESC, cleaned) = 1
)
SELECT column_name, count(*) - count(given) AS null_rows, count(given) - count(cleaned) AS null_word_rows,
    count(*) FILTER (lost) AS lost_rows, count(cleaned) FILTER (NOT lost) AS converted_rows,
    any_value(top_lost_value) AS top_lost_value, coalesce(any_value(copies), 0) AS top_lost_rows
FROM outcomes LEFT JOIN commonest USING (column_name)
GROUP BY column_name
