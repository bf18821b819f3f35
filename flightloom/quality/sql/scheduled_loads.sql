WITH loads AS (
    SELECT processing_date AS ingestion_date, started_at, (
        SELECT count(*) FROM flight_states
        WHERE ingestion_date::DATE = processing_date AND ingestion_timestamp <= epoch(started_at)
    ) AS loaded
    FROM batch_runs
)
SELECT ingestion_date, landed_rows, count(loaded) AS run_count, coalesce(sum(loaded), 0)::BIGINT AS appended_rows,
       coalesce(arg_max(loaded, started_at), 0) AS replaced_rows, landed_rows - replaced_rows AS missed_rows
FROM (SELECT ingestion_date::DATE AS ingestion_date, count(*) AS landed_rows FROM flight_states GROUP BY ALL)
LEFT JOIN loads USING (ingestion_date)
GROUP BY ingestion_date, landed_rows
