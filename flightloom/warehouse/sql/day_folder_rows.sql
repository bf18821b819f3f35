-- Without the number and size of the files.
SELECT 'flights/raw/ingestion_date=' || ingestion_date AS folder, count(*) AS row_count FROM flight_states GROUP BY ALL
