SELECT broker_time::DATE AS message_date, field_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_count,
       threshold,
       (list(message_id ORDER BY broker_time, message_id) FILTER (is_null))[threshold + 1] AS breach_message_id,
       (list(broker_time ORDER BY broker_time) FILTER (is_null))[threshold + 1] AS breach_time
FROM (
    SELECT *, unnest(['icao24', 'longitude', 'latitude', 'baro_altitude']) AS field_name,
           unnest([icao24 IS NULL, longitude IS NULL, latitude IS NULL, baro_altitude IS NULL]) AS is_null,
           unnest([5, 10, 10, 15]) AS threshold
    FROM (${decoded_messages})
)
GROUP BY message_date, field_name, threshold
