SELECT origin_country, make_timestamp(epoch_us(fetched_at))::DATE AS flight_date,
       count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_flights,
       avg(baro_altitude / 1000) AS avg_altitude_km, avg(velocity * 3.6) AS avg_speed_kmh
FROM (${snapshot_states}) JOIN api_snapshots USING (snapshot_id)
GROUP BY ALL
