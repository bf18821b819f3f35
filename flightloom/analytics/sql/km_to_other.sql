-- An expression: the great-circle distance from the row's position to that of the row `other`.
2 * 6371 * asin(sqrt(least(1,
    sin(radians(latitude - other.latitude) / 2) ** 2
    + cos(radians(other.latitude)) * cos(radians(latitude)) * sin(radians(longitude - other.longitude) / 2) ** 2
)))
