SELECT * FROM flight_states
UNION ALL BY NAME
SELECT * EXCLUDE (line_id) REPLACE (ingestion_date::VARCHAR AS ingestion_date) FROM staged_flights
