SELECT run_id, latest_date, (make_timestamp(epoch_us(started_at))::DATE - latest_date)::INT AS lag_days,
       CASE WHEN latest_date IS NULL THEN 'empty' WHEN lag_days <= 1 THEN 'fresh' ELSE 'stale' END AS status
FROM (
    SELECT *, (
        SELECT max(ingestion_date)::DATE FROM flight_states WHERE ingestion_timestamp <= epoch(started_at)
    ) AS latest_date
    FROM batch_runs
)
