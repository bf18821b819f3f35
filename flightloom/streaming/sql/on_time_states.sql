SELECT * FROM flight_states WHERE icao24 IS NOT NULL AND ingestion_timestamp - last_contact BETWEEN 0 AND 600
