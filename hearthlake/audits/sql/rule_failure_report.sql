WITH checks AS (
    SELECT source_name, listing_id, failed_expectations, unnest([
        'listing_id_exists', 'listing_id_positive', 'price_reasonable', 'covered_area_valid',
        'bedrooms_valid', 'bathrooms_valid', 'floor_within_building', 'title_length', 'url_valid',
        'coordinates_valid_if_present', 'has_images'
    ]) AS rule_name
    FROM ({{plans/evaluated_rows}})
)
SELECT source_name, rule_name, count(*) AS checked_rows,
    count(*) FILTER (rule_name IN failed_expectations) AS failed_rows,
    count(*) FILTER (failed_expectations = [rule_name]) AS sole_failure_rows,
    count(DISTINCT listing_id) FILTER (rule_name IN failed_expectations) AS failed_listings,
    failed_rows / checked_rows AS failed_share
FROM checks GROUP BY source_name, rule_name
