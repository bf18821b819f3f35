SELECT *, count(*) OVER (PARTITION BY icao24, last_contact) AS copy_count
FROM flight_states
WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY ingestion_timestamp, event_id) = 1
