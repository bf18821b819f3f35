WITH stored AS (
    SELECT 'flight_states' AS table_name, ingestion_date::DATE AS processing_date, 1 AS found FROM flight_states
    UNION ALL
    SELECT 'staged_flights', ingestion_date, 1 FROM staged_flights
)
SELECT table_name, processing_date, count(found) AS row_count, row_count > 0 AS passed,
       if(passed, NULL, 'No data found for date ' || processing_date) AS message
FROM (SELECT DISTINCT unnest(['flight_states', 'staged_flights']) AS table_name, processing_date FROM batch_runs)
LEFT JOIN stored USING (table_name, processing_date)
GROUP BY table_name, processing_date
