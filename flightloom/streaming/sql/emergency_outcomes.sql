WITH counted AS (${on_time_states})
SELECT *, landed_contact - last_contact AS seconds_to_ground
FROM (
    SELECT DISTINCT event_id, icao24, callsign, squawk, last_contact, (
        SELECT min(ground.last_contact) FROM counted AS ground
        WHERE ground.on_ground AND ground.icao24 = report.icao24
          AND ground.last_contact - report.last_contact BETWEEN 1 AND 7200
    ) AS landed_contact
    FROM counted AS report
    WHERE NOT on_ground AND squawk IN ('7500', '7600', '7700')
)
