-- Every message with its state fields. A quoted value keeps its quotes in `->`, so it casts to no number.
SELECT message_id, broker_time, arrival,
       doc ->> 'icao24' AS icao24,
       doc ->> 'callsign' AS callsign,
       doc ->> 'origin_country' AS origin_country,
       CASE WHEN json_type(doc, 'time_position') LIKE '%INT' THEN try_cast(doc ->> 'time_position' AS BIGINT) END
           AS time_position,
       CASE WHEN json_type(doc, 'last_contact') LIKE '%INT' THEN try_cast(doc ->> 'last_contact' AS BIGINT) END
           AS last_contact,
       try_cast((doc -> 'longitude') || '' AS DOUBLE) AS longitude,
       try_cast((doc -> 'latitude') || '' AS DOUBLE) AS latitude,
       try_cast((doc -> 'baro_altitude') || '' AS DOUBLE) AS baro_altitude,
       CASE WHEN json_type(doc, 'on_ground') = 'BOOLEAN' THEN (doc ->> 'on_ground') = 'true' END AS on_ground,
       try_cast((doc -> 'velocity') || '' AS DOUBLE) AS velocity,
       try_cast((doc -> 'true_track') || '' AS DOUBLE) AS true_track,
       try_cast((doc -> 'vertical_rate') || '' AS DOUBLE) AS vertical_rate,
       try_cast(regexp_extract(doc -> 'sensors', '^\[(\d|-|,|null)*\]\z') AS INTEGER[]) AS sensors,
       try_cast((doc -> 'geo_altitude') || '' AS DOUBLE) AS geo_altitude,
       doc ->> 'squawk' AS squawk,
       CASE WHEN json_type(doc, 'spi') = 'BOOLEAN' THEN (doc ->> 'spi') = 'true' END AS spi,
       CASE WHEN json_type(doc, 'position_source') LIKE '%INT' THEN try_cast(doc ->> 'position_source' AS INT) END
           AS position_source
FROM (${message_objects})
