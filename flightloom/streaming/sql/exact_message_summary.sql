-- What the live summary estimates.
SELECT origin_country, broker_time::DATE AS flight_date, count(DISTINCT icao24) AS unique_aircraft,
       count(*) AS total_flights, avg(baro_altitude / 1000) AS avg_altitude_km, avg(velocity * 3.6) AS avg_speed_kmh
FROM (${decoded_messages})
GROUP BY ALL
