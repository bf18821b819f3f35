WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY flight_date, origin_country) AS all_events
    FROM (SELECT DISTINCT * FROM (${described_states}))
)
SELECT flight_date, origin_country, anomaly_type, count(*) AS anomaly_count,
       count(DISTINCT icao24) AS unique_aircraft, count(*) / max(all_events) AS anomaly_rate,
       max(excess) AS max_excess
FROM events, LATERAL (${broken_limits})
GROUP BY ALL
