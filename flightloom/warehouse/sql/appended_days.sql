-- Without the size of the files.
SELECT load_no, loads.ingestion_date, count(event_id) AS rows_loaded,
       sum(rows_loaded) OVER (PARTITION BY loads.ingestion_date ORDER BY load_no)::BIGINT AS day_rows,
       sum(rows_loaded) OVER (ORDER BY load_no)::BIGINT AS table_rows
FROM (VALUES (1, DATE '2024-03-05'), (2, DATE '2024-03-06'), (3, DATE '2024-03-06')) AS loads (load_no, ingestion_date)
LEFT JOIN flight_states ON flight_states.ingestion_date::DATE = loads.ingestion_date
GROUP BY load_no, loads.ingestion_date
