WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM (${described_states})
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND on_ground IS NOT NULL AND is_located
    ORDER BY event_id
), steps AS (
    SELECT *, lag(points) OVER (PARTITION BY icao24 ORDER BY last_contact) AS other FROM points
), numbered AS (
    SELECT *, coalesce(other.on_ground OR last_contact - other.last_contact > 1800, true) AS starts_leg,
           sum(starts_leg::INT) OVER (PARTITION BY icao24 ORDER BY last_contact) AS leg
    FROM steps
    WHERE NOT on_ground
)
SELECT icao24, min(last_contact) AS start_contact, max(last_contact) AS end_contact, count(*) AS point_count,
       arg_min(callsign, last_contact) FILTER (callsign <> '') AS callsign, max(baro_altitude) AS max_altitude,
       sum(if(starts_leg, 0, ${km_to_other})) AS distance_km
FROM numbered
GROUP BY icao24, leg
