-- The events whose altitude is estimated.
SELECT DISTINCT event_id, baro_altitude, baro_altitude IS NULL AS imputed
FROM flight_states
WHERE NOT on_ground AND geo_altitude IS NOT NULL AND ingestion_date >= '2024-03-07'
