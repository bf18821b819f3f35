SELECT * FROM (${flight_metrics}) WHERE ingestion_date = DATE '2024-03-06'
