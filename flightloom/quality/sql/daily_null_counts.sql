SELECT ingestion_date::DATE AS ingestion_date, field_name, count(*) AS total_rows,
       count(*) FILTER (is_null) AS null_count, threshold, null_count <= threshold AS passed,
       if(passed, NULL, format('{}: {} nulls (threshold: {})', field_name, null_count, threshold)) AS issue
FROM (
    SELECT ingestion_date, unnest(['null_icao24', 'null_longitude', 'null_latitude', 'null_altitude']) AS field_name,
           unnest([icao24 IS NULL, longitude IS NULL, latitude IS NULL, baro_altitude IS NULL]) AS is_null,
           unnest([5, 10, 10, 15]) AS threshold
    FROM flight_states
)
GROUP BY ingestion_date, field_name, threshold
