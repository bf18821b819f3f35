-- The counts to forecast, and two simple forecasts to beat: the day before, and the country's mean hour.
WITH history AS (SELECT * FROM flight_states WHERE ingestion_date < '2024-03-09')
SELECT origin_country, ingestion_hour,
       count(DISTINCT event_id) FILTER (ingestion_date = '2024-03-09') AS actual_count,
       count(DISTINCT event_id) FILTER (ingestion_date = '2024-03-08') AS day_before,
       avg(count(DISTINCT event_id) FILTER (ingestion_date < '2024-03-09')) OVER (PARTITION BY origin_country)
           / (SELECT count(DISTINCT ingestion_date) FROM history) AS flat
FROM (
    SELECT DISTINCT origin_country, format('{:02d}', unnest(range(24))) AS ingestion_hour FROM history
    WHERE origin_country IS NOT NULL
)
LEFT JOIN flight_states USING (origin_country, ingestion_hour)
GROUP BY origin_country, ingestion_hour
