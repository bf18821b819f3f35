WITH trials AS (
    SELECT unnest([30, 60, 120, 300, 600, 1800, 3600, 21600, 86400]) AS allowance_seconds,
           ingestion_timestamp - last_contact AS lag, (last_contact // 300, origin_country) AS country_window
    FROM flight_states
    WHERE last_contact BETWEEN 1 AND ingestion_timestamp
)
SELECT allowance_seconds, count(*) FILTER (lag > allowance_seconds) AS lost_states,
       count(DISTINCT country_window) FILTER (lag > allowance_seconds) AS incomplete_windows,
       lost_states / count(*) AS lost_share, incomplete_windows / count(DISTINCT country_window) AS incomplete_share
FROM trials
GROUP BY allowance_seconds
