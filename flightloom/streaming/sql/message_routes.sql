SELECT message_id,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'malformed'
            WHEN (doc ->> 'test') = 'connection' THEN 'connection_test'
            WHEN (doc ->> 'icao24') IS NULL THEN 'no_aircraft' ELSE 'accepted' END AS route,
       if(route = 'accepted', doc ->> 'icao24', NULL) AS icao24,
       if(route = 'accepted', NULL, coalesce(octet_length(payload), 0)) AS kept_bytes
FROM (${message_objects})
