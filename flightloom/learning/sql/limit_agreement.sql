WITH labels AS (
    SELECT DISTINCT ON (event_id) event_id, is_fault FROM anomaly_reviews
    WHERE is_fault IS NOT NULL
    ORDER BY reviewed_at DESC, review_id DESC
), rules AS (
    SELECT is_fault, unnest(['HIGH_ALTITUDE', 'LOW_ALTITUDE', 'HIGH_SPEED', 'HIGH_VERTICAL_RATE']) AS anomaly_type,
           unnest([15000, -500, 340, 30]) AS usual,
           unnest([baro_altitude, baro_altitude, velocity, abs(vertical_rate)]) AS value
    FROM (SELECT DISTINCT * FROM flight_states) JOIN labels USING (event_id)
), trials AS (
    SELECT *, usual * limit_percent / 100 AS limit_value, if(usual < 0, value < limit_value, value > limit_value) AS hit
    FROM (SELECT *, unnest([70, 85, 100, 115, 130, 160, 200]) AS limit_percent FROM rules)
)
SELECT anomaly_type, limit_percent, limit_value, count(*) FILTER (hit) AS flagged,
       count(*) FILTER (hit AND is_fault) AS confirmed, confirmed / nullif(flagged, 0) AS "precision",
       confirmed / nullif(count(*) FILTER (is_fault), 0) AS recall
FROM trials
GROUP BY anomaly_type, limit_percent, limit_value
