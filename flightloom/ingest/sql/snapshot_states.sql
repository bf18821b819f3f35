SELECT snapshot_id, state_index,
       state ->> 0 AS icao24,
       regexp_replace(nullif(state ->> 1, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g') AS callsign,
       state ->> 2 AS origin_country,
       try_cast(regexp_extract(state ->> 3, '^-?\d+\z') AS BIGINT) AS time_position,
       try_cast(regexp_extract(state ->> 4, '^-?\d+\z') AS BIGINT) AS last_contact,
       try_cast(state ->> 5 AS DOUBLE) AS longitude,
       try_cast(state ->> 6 AS DOUBLE) AS latitude,
       try_cast(state ->> 7 AS DOUBLE) AS baro_altitude,
       try_cast(state ->> 8 AS BOOLEAN) AS on_ground,
       try_cast(state ->> 9 AS DOUBLE) AS velocity,
       try_cast(state ->> 10 AS DOUBLE) AS true_track,
       try_cast(state ->> 11 AS DOUBLE) AS vertical_rate,
       try_cast(state -> 12 AS INTEGER[]) AS sensors,
       try_cast(state ->> 13 AS DOUBLE) AS geo_altitude,
       state ->> 14 AS squawk,
       try_cast(state ->> 15 AS BOOLEAN) AS spi,
       try_cast(regexp_extract(state ->> 16, '^-?\d+\z') AS INT) AS position_source
FROM (${snapshot_elements})
WHERE json_array_length(state) > 0
