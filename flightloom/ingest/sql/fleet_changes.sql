WITH pairs AS (
    SELECT snapshot_id, poller_id,
           lag(snapshot_id) OVER (PARTITION BY poller_id ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id
    FROM (${snapshot_lists})
    WHERE len(states) > 0
    QUALIFY previous_snapshot_id IS NOT NULL
), fleet AS (
    SELECT snapshot_id AS seen_in, icao24, max(last_contact) AS contact
    FROM (${snapshot_states})
    WHERE icao24 IS NOT NULL
    GROUP BY ALL
), aircraft AS (
    SELECT snapshot_id, icao24, bool_or(seen_in = snapshot_id) AS is_here, bool_or(seen_in <> snapshot_id) AS was_here,
           count(contact) = 2 AND min(contact) = max(contact) AS is_stale
    FROM (SELECT snapshot_id, unnest([snapshot_id, previous_snapshot_id]) AS seen_in FROM pairs)
    JOIN fleet USING (seen_in)
    GROUP BY ALL
)
SELECT snapshot_id, poller_id, previous_snapshot_id,
       count(*) FILTER (NOT was_here) AS appeared, count(*) FILTER (NOT is_here) AS vanished,
       count(*) FILTER (is_here AND was_here) AS kept, count(*) FILTER (is_stale) AS stale
FROM pairs LEFT JOIN aircraft USING (snapshot_id)
GROUP BY ALL
