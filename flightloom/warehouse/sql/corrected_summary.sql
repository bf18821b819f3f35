WITH winners AS (${winning_lines})
SELECT origin_country, ingestion_date::DATE AS flight_date, count(DISTINCT icao24) AS unique_aircraft,
       count(*) AS total_flights, avg(baro_altitude / 1000) AS avg_altitude_km, avg(velocity * 3.6) AS avg_speed_kmh
FROM (SELECT * FROM flight_states ANTI JOIN winners USING (event_id) UNION ALL BY NAME SELECT * FROM winners)
GROUP BY ALL
