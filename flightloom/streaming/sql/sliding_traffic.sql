SELECT make_timestamp((last_contact // 300 - steps_back) * 300 * 1000000) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, origin_country,
       count(DISTINCT icao24) AS unique_aircraft, count(*) AS state_count
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM (${on_time_states}))
WHERE NOT on_ground
GROUP BY window_start, origin_country
