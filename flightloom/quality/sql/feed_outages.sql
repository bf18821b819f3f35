SELECT make_timestamp(earlier * 1000000) AS outage_start, make_timestamp(later * 1000000) AS outage_end,
       later - earlier AS gap_seconds, gap_seconds // 120 - 1 AS missed_polls
FROM (SELECT ingestion_timestamp AS later, lag(later) OVER (ORDER BY later) AS earlier FROM flight_states)
WHERE gap_seconds > 600
