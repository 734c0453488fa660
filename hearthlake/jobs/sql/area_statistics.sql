{{plans/two_decimals avg(covered_area_sqft)}} AS avg_covered_area_sqft,
{{plans/two_decimals quantile_disc(covered_area_sqft, 0.5)}} AS median_covered_area_sqft
