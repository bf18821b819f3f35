WITH cells AS (
    SELECT ingestion_date, unnest(['icao24', 'callsign', 'origin_country', 'squawk']) AS column_name,
           unnest([icao24, callsign, origin_country, squawk]) AS text
    FROM flight_states
    UNION ALL BY NAME
    SELECT ingestion_date,
           unnest(['longitude', 'latitude', 'baro_altitude', 'velocity', 'true_track', 'vertical_rate',
                   'geo_altitude']) AS column_name,
           unnest([longitude, latitude, baro_altitude, velocity, true_track, vertical_rate, geo_altitude]) AS number
    FROM flight_states
)
SELECT ingestion_date::DATE AS ingestion_date, column_name, count(*) AS row_count,
       count(*) - count(text) - count(number) AS null_count,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
       stddev_pop(number) AS stddev_value
FROM cells
GROUP BY ALL
