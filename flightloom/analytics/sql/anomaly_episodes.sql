WITH hits AS (
    SELECT icao24, anomaly_type, last_contact, excess,
           last_contact - lag(last_contact) OVER (PARTITION BY icao24, anomaly_type ORDER BY last_contact) AS gap
    FROM flight_states, LATERAL (${broken_limits})
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY icao24, anomaly_type ORDER BY last_contact) AS episode
    FROM hits
)
SELECT icao24, anomaly_type, min(last_contact) AS start_contact, max(last_contact) AS end_contact,
       count(DISTINCT last_contact) AS hit_count, max(excess) AS max_excess
FROM numbered
GROUP BY icao24, anomaly_type, episode
