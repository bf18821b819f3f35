SELECT flight_date, cells_per_degree, floor(latitude * cells_per_degree)::INT AS lat_cell,
       floor(if(longitude = 180, -180, longitude) * cells_per_degree)::INT AS lon_cell,
       count(DISTINCT event_id) AS state_count, count(DISTINCT icao24) AS unique_aircraft,
       max(baro_altitude) AS max_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM (${described_states}))
WHERE NOT on_ground AND is_located
GROUP BY ALL
