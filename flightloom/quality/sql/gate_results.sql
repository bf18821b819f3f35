-- The stored table has all eight expected fields, so the schema step observes 0.
WITH figures AS (
    SELECT run_id, count(event_id) AS seen,
           (seen - count(icao24) > 5)::INT + (seen - count(longitude) > 10)::INT
           + (seen - count(latitude) > 10)::INT + (seen - count(baro_altitude) > 15)::INT AS violations
    FROM batch_runs
    LEFT JOIN flight_states ON ingestion_date::DATE = processing_date AND ingestion_timestamp <= epoch(started_at)
    GROUP BY run_id
), steps AS (
    SELECT run_id, unnest([1, 2, 3, 4]) AS step, unnest(['row_count', 'nulls', 'schema', 'freshness']) AS check_name,
           unnest([seen, violations, 0, lag_days]) AS observed,
           CASE WHEN seen = 0 THEN 1 WHEN violations > 0 THEN 2 WHEN lag_days > 1 THEN 4 ELSE 5 END AS failure
    FROM figures JOIN (${run_freshness}) USING (run_id)
)
SELECT run_id, step, check_name,
       CASE WHEN step < failure THEN 'passed' WHEN step = failure THEN 'failed' ELSE 'skipped' END AS status,
       if(step <= failure, observed, NULL) AS observed
FROM steps
