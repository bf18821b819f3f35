WITH winners AS (${winning_lines})
SELECT DISTINCT * FROM (${raw_flights}) ANTI JOIN winners USING (event_id)
UNION ALL BY NAME
SELECT * FROM winners
