SELECT sensor_id, ingestion_date::DATE AS flight_date, count(DISTINCT event_id) AS state_count,
       count(DISTINCT icao24) AS unique_aircraft,
       count(DISTINCT event_id) FILTER (list_unique(sensors) = 1) AS sole_count,
       min(baro_altitude) FILTER (NOT on_ground) AS min_altitude
FROM (SELECT *, unnest(sensors) AS sensor_id FROM flight_states)
WHERE sensor_id IS NOT NULL
GROUP BY ALL
