-- Without the processing time.
SELECT make_timestamp(last_contact // 300 * 300 * 1000000) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, origin_country, count(*) AS flight_count,
       avg(baro_altitude) AS avg_altitude, avg(velocity) AS avg_speed,
       count(*) FILTER (on_ground) AS grounded_count, count(*) FILTER (NOT on_ground) AS airborne_count
FROM (${decoded_messages})
WHERE arrival - last_contact BETWEEN 0 AND 600
GROUP BY window_start, origin_country
