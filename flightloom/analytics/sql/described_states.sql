-- Every landed state with its day, its units, its phase and whether its position is valid.
SELECT *, ingestion_date::DATE AS flight_date, baro_altitude / 1000 AS altitude_km, velocity * 3.6 AS speed_kmh,
       CASE WHEN on_ground THEN 'GROUND' WHEN vertical_rate IS NULL THEN 'UNKNOWN'
            WHEN vertical_rate > 2.5 THEN 'CLIMB' WHEN vertical_rate < -2.5 THEN 'DESCENT'
            ELSE 'CRUISE' END AS flight_phase,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AS is_located
FROM flight_states
