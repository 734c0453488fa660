{{plans/usable_position}} AS has_coordinates,
trim(concat(project_name), ' ') <> '' AS has_project,
trim(concat(dev_name), ' ') <> '' AS has_developer,
trim(concat(landmark), ' ') <> '' AS has_landmark,
trim(concat(auto_desc, seo_desc, detail_desc), ' ') <> '' AS has_description,
image_count > 0 AS has_images,
coalesce(len(amenities), 0)::INT AS amenity_count,
coalesce(len(lux_amenities), 0)::INT AS lux_amenity_count,
lower(trim(user_type, ' ')) = 'owner' AS is_owner_listing,
lower(trim(user_type, ' ')) IN ('agent', 'broker') AS is_broker_listing,
lower(trim(user_type, ' ')) = 'builder' AS is_builder_listing
