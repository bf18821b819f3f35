WITH points AS (SELECT DISTINCT ON (icao24, last_contact) * FROM (${on_time_states}) ORDER BY event_id)
SELECT icao24, last_contact, make_timestamp((last_contact + 600) * 1000000) AS alert_at,
       callsign, latitude, longitude, baro_altitude
FROM points
QUALIFY NOT on_ground
    AND last_contact + 600 < max(last_contact) OVER ()
    AND coalesce(lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) > last_contact + 600, true)
