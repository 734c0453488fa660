{{plans/two_decimals if(covered_area_sqft > 0, price / covered_area_sqft, sqft_price)}} AS price_per_sqft,
CASE WHEN lower(carpet_area_unit) IN ('sq-ft', 'sqft', 'sq ft', 'square feet')
    THEN try_cast(carpet_area_raw AS DOUBLE) END AS carpet_area_sqft,
{{plans/two_decimals if(carpet_area_sqft > 0, price / carpet_area_sqft, NULL)}} AS carpet_price_per_sqft,
CASE WHEN coalesce(price_per_sqft, 0) NOT BETWEEN 500 AND 100000 THEN true
    ELSE covered_area_sqft > 10000 END AS is_ppsf_outlier,
CASE WHEN is_ppsf_outlier = false THEN price_per_sqft END AS benchmark_price_per_sqft
