WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM (${described_states})
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
    ORDER BY event_id
), steps AS (
    SELECT *,
           lag(flight_phase) OVER track <> flight_phase OR last_contact - lag(last_contact) OVER track > 600 AS breaks
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY last_contact)
), segments AS (
    SELECT icao24, min(last_contact) AS start_contact, max(last_contact) AS end_contact, flight_phase,
           count(*) AS point_count, arg_min(baro_altitude, last_contact) AS start_altitude,
           arg_max(baro_altitude, last_contact) AS end_altitude
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY icao24 ORDER BY last_contact) AS segment FROM steps)
    GROUP BY icao24, segment, flight_phase
)
SELECT *, if(lead(start_contact) OVER track - end_contact <= 600, lead(flight_phase) OVER track, NULL) AS next_phase
FROM segments
WINDOW track AS (PARTITION BY icao24 ORDER BY start_contact)
