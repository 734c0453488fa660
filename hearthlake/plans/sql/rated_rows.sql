SELECT * EXCLUDE (quotient) REPLACE ({{plans/place_names}}, trim(property_type, ' ') AS property_type),
    CASE WHEN quotient BETWEEN 500 AND 100000 AND covered_area_sqft <= 10000 THEN quotient END AS rate
FROM (SELECT *, {{plans/two_decimals price / nullif(covered_area_sqft, 0)}} AS quotient FROM $1)
