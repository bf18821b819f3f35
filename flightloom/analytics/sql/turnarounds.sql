WITH movements AS (
    SELECT icao24, last_contact, is_landing, ground.callsign, ground.latitude, ground.longitude
    FROM (${located_movements})
)
SELECT icao24, other.last_contact AS landed_contact, last_contact AS takeoff_contact,
       last_contact - other.last_contact AS ground_seconds, other.callsign AS arriving_callsign,
       callsign AS departing_callsign, other.latitude, other.longitude
FROM (SELECT *, lag(movements) OVER (PARTITION BY icao24 ORDER BY last_contact) AS other FROM movements)
WHERE other.is_landing AND NOT is_landing AND ${km_to_other} <= 10
