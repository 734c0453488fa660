coalesce(nullif(trim(city_name, ' '), ''), 'Unknown City') AS city_name,
coalesce(nullif(trim(locality_name, ' '), ''), 'Unknown Locality') AS locality_name
