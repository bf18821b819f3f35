WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS version_count FROM staged_flights
    WHERE event_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id)
), sent_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sent)
    UNPIVOT INCLUDE NULLS (sent_value FOR name IN (COLUMNS(* EXCLUDE (event_id))))
), landed_cells AS (
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM flight_states)
    UNPIVOT INCLUDE NULLS (landed_value FOR name IN (COLUMNS(* EXCLUDE (event_id))))
), compared AS (
    SELECT event_id, true AS has_landed,
           string_agg(name, ',' ORDER BY name) FILTER (sent_value IS DISTINCT FROM landed_value) AS differences
    FROM sent_cells JOIN landed_cells USING (event_id, name)
    GROUP BY event_id
)
SELECT event_id, line_id, version_count,
       CASE WHEN has_landed IS NULL THEN 'new' WHEN differences IS NULL THEN 'same' ELSE 'changed' END AS status,
       coalesce(differences, '') AS changed_columns
FROM sent LEFT JOIN compared USING (event_id)
