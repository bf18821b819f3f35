WITH points AS (
    SELECT DISTINCT ON (icao24, time_position) icao24, time_position, latitude, longitude, baro_altitude
    FROM (${described_states})
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND NOT on_ground AND baro_altitude >= 1000 AND is_located
    ORDER BY event_id
), pairs AS (
    SELECT a.*, b AS other
    FROM points AS a JOIN points AS b ON b.time_position BETWEEN a.time_position - 10 AND a.time_position + 10
)
SELECT icao24 AS icao24_a, time_position AS time_a, other.icao24 AS icao24_b, other.time_position AS time_b,
       round(metres)::BIGINT AS distance_m, abs(baro_altitude - other.baro_altitude) AS vertical_m
FROM (SELECT *, 1000 * (${km_to_other}) AS metres FROM pairs)
WHERE least(icao24, other.icao24) <> other.icao24 AND vertical_m < 300 AND metres < 9260
