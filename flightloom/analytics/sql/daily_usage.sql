WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) icao24, last_contact, on_ground FROM flight_states
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND on_ground IS NOT NULL
    ORDER BY event_id
), intervals AS (
    SELECT *, lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) AS next_contact FROM points
    QUALIFY next_contact - last_contact <= 600
)
SELECT icao24, make_timestamp(moment * 1000000)::DATE AS flight_date,
       count(*) FILTER (NOT on_ground) AS airborne_seconds, count(*) FILTER (on_ground) AS ground_seconds
FROM (SELECT *, unnest(range(last_contact, next_contact)) AS moment FROM intervals)
GROUP BY ALL
