SELECT ingestion_date, if(count(event_id) > 0, 'loaded', 'empty') AS status, count(event_id) AS lake_rows,
       count(event_id) AS table_rows, count(*) FILTER (is_anomaly) AS anomaly_rows
FROM (SELECT DATE '2024-03-01' + range::INT AS ingestion_date FROM range(9))
LEFT JOIN (${flight_metrics}) USING (ingestion_date)
GROUP BY ingestion_date
