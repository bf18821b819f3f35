SELECT ingestion_date, ingestion_hour, len(lags) AS state_count,
       lags[(state_count * 50 + 99) // 100] AS p50_lag, lags[(state_count * 95 + 99) // 100] AS p95_lag,
       lags[(state_count * 99 + 99) // 100] AS p99_lag, lags[-1] AS max_lag, late_count, early_count
FROM (
    SELECT ingestion_date::DATE AS ingestion_date, ingestion_hour,
           list_sort(list(ingestion_timestamp - last_contact)) AS lags,
           count(*) FILTER (ingestion_timestamp - last_contact > 600) AS late_count,
           count(*) FILTER (ingestion_timestamp < last_contact) AS early_count
    FROM flight_states
    WHERE last_contact IS NOT NULL
    GROUP BY ALL
)
