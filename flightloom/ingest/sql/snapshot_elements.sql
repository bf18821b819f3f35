SELECT snapshot_id, (generate_subscripts(states, 1) - 1)::INT AS state_index, unnest(states) AS state
FROM (${snapshot_lists})
