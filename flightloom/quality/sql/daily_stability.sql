WITH envelope(reading, low, high) AS (
    VALUES ('baro_altitude', -500, 15000), ('velocity', 0, 340), ('vertical_rate', -30, 30)
), counts AS (
    SELECT ingestion_date::DATE AS ingestion_date, reading, count(*) AS states,
           CASE WHEN value IS NULL THEN -1 WHEN value < low THEN 0 WHEN value >= high THEN 21
                ELSE floor(20 * (value - low) / (high - low)) + 1 END AS bin
    FROM flight_states UNPIVOT INCLUDE NULLS (value FOR reading IN (baro_altitude, velocity, vertical_rate))
    JOIN envelope USING (reading)
    GROUP BY ALL
), all_bins AS (
    SELECT *, unnest(range(-1, 22)) AS bin
    FROM (SELECT ingestion_date, reading, sum(states)::BIGINT AS state_count FROM counts GROUP BY ALL)
), shares AS (
    SELECT *, (coalesce(states, 0)::DOUBLE + 0.5) / (state_count + 11.5) AS share
    FROM all_bins LEFT JOIN counts USING (ingestion_date, reading, bin)
)
SELECT ingestion_date, reading, other.ingestion_date AS compared_date, state_count,
       sum((share - other.share) * ln(share / other.share)) AS stability_index, stability_index > 0.25 AS is_major_shift
FROM (SELECT *, lag(shares) OVER (PARTITION BY reading, bin ORDER BY ingestion_date) AS other FROM shares)
WHERE other IS NOT NULL
GROUP BY ingestion_date, reading, compared_date, state_count
