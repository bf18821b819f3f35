-- Without the processing time.
SELECT make_timestamp(last_contact // 3600 * 3600 * 1000000) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, origin_country, count(*) AS flight_count,
       avg(baro_altitude) AS avg_altitude, avg(velocity) AS avg_speed,
       count(*) FILTER (on_ground) AS grounded_count, count(*) FILTER (NOT on_ground) AS airborne_count
FROM flight_states
WHERE last_contact IS NOT NULL
GROUP BY window_start, origin_country
