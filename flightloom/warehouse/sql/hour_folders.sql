SELECT format('ingestion_date={}/ingestion_hour={}', ingestion_date, ingestion_hour) AS relative_path,
       count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM flight_states
GROUP BY ALL
