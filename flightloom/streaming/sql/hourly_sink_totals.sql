SELECT sink, date_trunc('hour', broker_time) AS hour_start, count(*) AS row_count,
       count(DISTINCT message_id) AS message_count, count(DISTINCT icao24) AS unique_aircraft
FROM (SELECT *, unnest(['archive', 'live']) AS sink FROM (${decoded_messages}))
GROUP BY ALL
