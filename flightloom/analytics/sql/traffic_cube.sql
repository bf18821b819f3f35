SELECT grouping(flight_date, origin_country, flight_phase)::INT AS rollup_level,
       flight_date, origin_country, flight_phase, count(*) AS total_flights,
       count(DISTINCT icao24) AS unique_aircraft, avg(altitude_km) AS avg_altitude_km, avg(speed_kmh) AS avg_speed_kmh
FROM (${described_states})
GROUP BY CUBE (flight_date, origin_country, flight_phase)
HAVING count(*) > 0
