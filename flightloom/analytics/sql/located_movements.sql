-- Every take-off and landing of an aircraft with an address of its own, with its ground report as `ground`.
WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM (${described_states})
    WHERE icao24 <> '000000' AND last_contact IS NOT NULL AND on_ground IS NOT NULL AND is_located
    ORDER BY event_id
)
SELECT icao24, last_contact, on_ground AS is_landing, if(on_ground, points, lag(points) OVER track) AS ground
FROM points
WINDOW track AS (PARTITION BY icao24 ORDER BY last_contact)
QUALIFY on_ground <> lag(on_ground) OVER track AND last_contact - lag(last_contact) OVER track <= 600
