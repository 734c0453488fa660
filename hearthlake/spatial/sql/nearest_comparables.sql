WITH homes AS (SELECT * FROM ({{plans/current_rows listing_history}}) WHERE {{plans/usable_position}}), pairs AS (
    SELECT home.listing_id, other.listing_id AS comparable_id, {{spatial/metres_apart}} AS distance_m,
        other.price AS comparable_price
    FROM homes home JOIN homes other USING (property_type, bedrooms)
    WHERE home.listing_id <> other.listing_id
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, comparable_id)::INT AS comparable_no,
    comparable_id, distance_m, comparable_price
FROM pairs WHERE distance_m <= 2000
QUALIFY comparable_no <= 5
