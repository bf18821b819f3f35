WITH points AS (
    SELECT DISTINCT ON (icao24, time_position) icao24, time_position, latitude, longitude, baro_altitude
    FROM (${described_states})
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND is_located
    ORDER BY event_id
), steps AS (
    SELECT *, lead(points) OVER (PARTITION BY icao24 ORDER BY time_position) AS other FROM points
), ticks AS (
    SELECT *, unnest(range((time_position + 59) // 60 * 60, other.time_position, 60)) AS minute_epoch
    FROM steps
    WHERE other.time_position - time_position <= 600
), moved AS (
    SELECT *, (minute_epoch - time_position) / (other.time_position - time_position) AS progress,
           other.longitude - longitude AS eastward,
           longitude + (eastward + 360 * ((eastward < -180)::INT - (eastward >= 180)::INT)) * progress AS unwrapped
    FROM ticks
)
SELECT icao24, minute_epoch, latitude + (other.latitude - latitude) * progress AS latitude,
       unwrapped + 360 * ((unwrapped < -180)::INT - (unwrapped >= 180)::INT) AS longitude,
       baro_altitude + (other.baro_altitude - baro_altitude) * progress AS baro_altitude
FROM moved
