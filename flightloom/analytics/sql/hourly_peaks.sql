WITH covered AS (
    SELECT icao24, unnest(range(last_contact, last_contact + 300)) AS moment
    FROM flight_states
    WHERE NOT on_ground AND icao24 IS NOT NULL
)
SELECT make_timestamp(moment // 3600 * 3600 * 1000000) AS hour_start, count(DISTINCT icao24) AS peak_aircraft,
       make_timestamp(moment * 1000000) AS peak_at
FROM covered
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_aircraft DESC, moment) = 1
