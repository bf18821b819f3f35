SELECT origin_country, flight_date, count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_flights,
       avg(altitude_km) AS avg_altitude_km, avg(speed_kmh) AS avg_speed_kmh
FROM (${described_states})
GROUP BY ALL
