WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM (${on_time_states})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY event_id
)
SELECT icao24, last_contact, event_id, other.last_contact AS previous_contact, ${km_to_other} AS distance_km,
       distance_km * 1000 / (last_contact - previous_contact) AS implied_speed
FROM (SELECT *, lag(points) OVER (PARTITION BY icao24 ORDER BY last_contact) AS other FROM points)
WHERE last_contact - previous_contact <= 600 AND distance_km > 10 AND implied_speed > 600
