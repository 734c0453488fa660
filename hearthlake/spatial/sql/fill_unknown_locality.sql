WITH listings AS (
    SELECT *, {{plans/usable_position}} AS placed FROM ({{plans/current_rows listing_history}})
), centres AS (
    SELECT locality_id, quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
    FROM listings WHERE placed AND locality_id IS NOT NULL GROUP BY locality_id HAVING count(*) >= 5
), nearest AS (
    SELECT listing_id, other.locality_id AS filled_locality_id, {{spatial/metres_apart}} AS distance_m
    FROM listings home JOIN centres other ON other.latitude BETWEEN home.latitude - 0.1 AND home.latitude + 0.1
    WHERE home.locality_id IS NULL AND placed AND distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, filled_locality_id) = 1
)
SELECT listing_id, filled_locality_id, distance_m
FROM listings LEFT JOIN nearest USING (listing_id) WHERE locality_id IS NULL
