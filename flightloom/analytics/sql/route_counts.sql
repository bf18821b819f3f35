SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trip_count, count(DISTINCT icao24) AS unique_aircraft,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds
FROM (${ground_trips})
GROUP BY from_lat, from_lon, to_lat, to_lon
