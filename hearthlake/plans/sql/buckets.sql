CASE WHEN price < 5000000 THEN '<50L' WHEN price < 10000000 THEN '50L-1Cr' WHEN price < 20000000 THEN '1Cr-2Cr'
    WHEN price < 50000000 THEN '2Cr-5Cr' WHEN price < 100000000 THEN '5Cr-10Cr' ELSE '10Cr+' END AS price_bucket,
CASE WHEN covered_area_sqft < 500 THEN '<500 sqft' WHEN covered_area_sqft < 1000 THEN '500-999 sqft'
    WHEN covered_area_sqft < 1500 THEN '1000-1499 sqft' WHEN covered_area_sqft < 2500 THEN '1500-2499 sqft'
    WHEN covered_area_sqft < 5000 THEN '2500-4999 sqft' WHEN covered_area_sqft >= 5000 THEN '5000+ sqft'
    ELSE 'Unknown' END AS covered_area_bucket,
CASE WHEN bedrooms <= 4 THEN bedrooms || ' BHK' WHEN bedrooms > 4 THEN '5+ BHK' ELSE 'Unknown' END AS bedroom_bucket
