count(*) FILTER (possession_category = 'Ready to Move') AS ready_to_move_count,
count(*) FILTER (possession_category = 'Under Construction') AS under_construction_count,
count(*) FILTER (is_owner_listing) AS owner_listing_count,
count(*) FILTER (is_broker_listing) AS broker_listing_count,
count(*) FILTER (is_builder_listing) AS builder_listing_count
