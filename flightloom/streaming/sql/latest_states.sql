SELECT DISTINCT ON (icao24) * FROM flight_states
WHERE icao24 IS NOT NULL AND last_contact <= ingestion_timestamp
ORDER BY last_contact DESC, ingestion_timestamp DESC, event_id DESC
