SELECT DISTINCT ON (event_id) * EXCLUDE (line_id) FROM staged_flights
WHERE event_id IS NOT NULL AND icao24 IS NOT NULL
ORDER BY line_id DESC
