WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM (${on_time_states})
    WHERE on_ground IS NOT NULL
    ORDER BY event_id
)
SELECT icao24, last_contact, if(on_ground, 'LANDING', 'TAKEOFF') AS movement, other.last_contact AS previous_contact,
       if(on_ground, callsign, other.callsign) AS callsign, if(on_ground, latitude, other.latitude) AS latitude,
       if(on_ground, longitude, other.longitude) AS longitude
FROM (SELECT *, lag(points) OVER (PARTITION BY icao24 ORDER BY last_contact) AS other FROM points)
WHERE last_contact - previous_contact <= 600 AND on_ground <> other.on_ground
