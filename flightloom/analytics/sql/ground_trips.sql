WITH stops AS (
    SELECT DISTINCT ON (icao24, last_contact)
           icao24, last_contact, floor(latitude)::INT AS to_lat, floor(longitude)::INT AS to_lon
    FROM (${described_states})
    WHERE on_ground AND is_located AND last_contact IS NOT NULL AND icao24 <> '000000'
    ORDER BY event_id
)
SELECT icao24, lag(to_lat) OVER track AS from_lat, lag(to_lon) OVER track AS from_lon, to_lat, to_lon,
       last_contact - lag(last_contact) OVER track AS duration
FROM stops
WINDOW track AS (PARTITION BY icao24 ORDER BY last_contact)
QUALIFY from_lat <> to_lat OR from_lon <> to_lon
