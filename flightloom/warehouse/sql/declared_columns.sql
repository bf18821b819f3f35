WITH filled AS (
    SELECT 'states' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM flight_states) ON COLUMNS(*))
    UNION ALL
    SELECT 'deliveries', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM staged_flights WHERE event_id IS NOT NULL AND icao24 IS NOT NULL)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'reviews', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM anomaly_reviews WHERE is_fault IS NOT NULL) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'runs', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM batch_runs) ON COLUMNS(*))
), types AS (
    SELECT declared AS table_name, column_name AS name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'INTEGER[]' THEN 'array<int>'
                ELSE lower(split_part(data_type, ' ', 1)) END AS data_type
    FROM information_schema.columns
    JOIN (
        VALUES ('flight_states', 'states'), ('staged_flights', 'deliveries'), ('anomaly_reviews', 'reviews'),
               ('batch_runs', 'runs')
    ) AS sources(table_name, declared) USING (table_name)
)
SELECT table_name, name AS column_name, data_type,
       table_name || '.' || name IN ('deliveries.event_id', 'deliveries.icao24', 'reviews.is_fault') AS is_required,
       table_name || '.' || name IN ('deliveries.ingestion_date', 'reviews.reviewed_at') AS is_partition,
       CASE table_name || '.' || name WHEN 'states.icao24' THEN 1 WHEN 'states.callsign' THEN 2
            WHEN 'reviews.event_id' THEN 1 END AS cluster_position,
       value AS value_count
FROM filled JOIN types USING (table_name, name)
