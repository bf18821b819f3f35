SELECT * EXCLUDE (sensors, squawk, spi, position_source) REPLACE (ingestion_date::DATE AS ingestion_date)
FROM flight_states
WHERE event_id IS NOT NULL AND icao24 IS NOT NULL
