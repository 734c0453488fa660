WITH listings AS (
    SELECT *, {{plans/usable_position}} AS placed FROM ({{plans/current_rows listing_history}})
), centres AS (
    SELECT locality_id, quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
    FROM listings WHERE placed AND locality_id IS NOT NULL GROUP BY locality_id HAVING count(*) >= 5
), readings AS (
    SELECT listing_id, locality_id, 'confirmed' AS status, latitude, longitude FROM listings
    UNION ALL SELECT listing_id, locality_id, 'swapped', longitude, latitude FROM listings
), fitting AS (
    SELECT home.* FROM (FROM readings WHERE {{plans/usable_position}}) home JOIN centres other USING (locality_id)
    WHERE {{spatial/metres_apart}} <= 10000
    QUALIFY status = min(status) OVER (PARTITION BY listing_id)
)
SELECT listing_id, home.locality_id,
    coalesce(status, CASE WHEN NOT placed THEN 'missing' WHEN centre.latitude IS NULL THEN 'unchecked'
        ELSE 'misplaced' END) AS position_status,
    coalesce(fitting.latitude, centre.latitude, if(placed, home.latitude, NULL)) AS latitude,
    coalesce(fitting.longitude, centre.longitude, if(placed, home.longitude, NULL)) AS longitude
FROM listings home LEFT JOIN centres centre USING (locality_id) LEFT JOIN fitting USING (listing_id)
