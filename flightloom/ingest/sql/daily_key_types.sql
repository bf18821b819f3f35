WITH objects AS (
    SELECT broker_time::DATE AS message_date, doc,
           ['icao24', 'callsign', 'origin_country', 'time_position', 'last_contact', 'longitude', 'latitude',
            'baro_altitude', 'on_ground', 'velocity', 'true_track', 'vertical_rate', 'sensors', 'geo_altitude',
            'squawk', 'spi', 'position_source'] AS state_fields
    FROM (${message_objects})
    WHERE doc IS NOT NULL
), fields AS (
    SELECT *, lower(json_type(doc, '/' || field_name)) AS type_name
    FROM (SELECT *, unnest(list_distinct(json_keys(doc) || state_fields)) AS field_name FROM objects)
)
SELECT message_date, field_name,
       CASE WHEN type_name IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN type_name = 'varchar' THEN 'string'
            ELSE coalesce(type_name, 'missing') END AS json_type,
       list_contains(state_fields, field_name) AS declared, count(*) AS message_count
FROM fields
GROUP BY ALL
