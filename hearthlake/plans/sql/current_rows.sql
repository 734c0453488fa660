SELECT * FROM $1 QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY {{plans/newest_first}}) = 1
