round(2 * 6371000 * asin(sqrt(least(1, sin(radians(other.latitude - home.latitude) / 2) ** 2
    + cos(radians(home.latitude)) * cos(radians(other.latitude))
    * sin(radians(other.longitude - home.longitude) / 2) ** 2))))::BIGINT
