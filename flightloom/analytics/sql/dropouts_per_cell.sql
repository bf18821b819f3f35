WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) * FROM (${described_states})
    WHERE icao24 <> '000000' AND last_contact IS NOT NULL
    ORDER BY event_id
), steps AS (
    SELECT *, lead(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) - last_contact AS silence FROM points
)
SELECT floor(latitude)::INT AS lat_cell, floor(if(longitude = 180, -180, longitude))::INT AS lon_cell,
       count(*) AS report_count, count(*) FILTER (silence > 300) AS dropout_count,
       count(DISTINCT icao24) FILTER (silence > 300) AS aircraft_affected,
       (sum(silence) FILTER (silence > 300))::BIGINT AS silent_seconds, dropout_count / report_count AS dropout_rate
FROM steps
WHERE NOT on_ground AND is_located AND silence <= 1800
GROUP BY lat_cell, lon_cell
HAVING dropout_count > 0
