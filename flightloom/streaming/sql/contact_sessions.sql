WITH gaps AS (
    SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS gap
    FROM (${on_time_states})
)
SELECT icao24, min(last_contact) AS start_contact, max(last_contact) AS end_contact, count(*) AS state_count,
       count(*) FILTER (NOT on_ground) AS airborne_count, max(baro_altitude) AS max_altitude
FROM (SELECT *, count(*) FILTER (gap > 1200) OVER (PARTITION BY icao24 ORDER BY last_contact) AS number FROM gaps)
GROUP BY icao24, number
