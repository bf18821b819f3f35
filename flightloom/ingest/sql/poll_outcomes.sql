SELECT snapshot_id,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'unreadable' WHEN len(states) > 0 THEN 'ok' ELSE 'no_data' END AS outcome,
       coalesce(COLUMNS('_count|unique_aircraft'), 0)
FROM (${snapshot_lists})
LEFT JOIN (
    SELECT snapshot_id,
           count(*) FILTER (json_array_length(state) > 0) AS state_count,
           count(*) - state_count AS skipped_count,
           count(*) FILTER (json_array_length(state) BETWEEN 1 AND 16) AS short_count,
           count(*) FILTER (json_array_length(state) > 17) AS long_count,
           count(DISTINCT state ->> 0) AS unique_aircraft
    FROM (${snapshot_elements})
    GROUP BY snapshot_id
) USING (snapshot_id)
