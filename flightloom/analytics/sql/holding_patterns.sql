WITH points AS (
    SELECT DISTINCT ON (icao24, last_contact) icao24, last_contact, floor(true_track)::INT AS heading
    FROM flight_states
    WHERE icao24 <> '000000' AND last_contact IS NOT NULL AND NOT on_ground AND true_track BETWEEN 0 AND 360
    ORDER BY event_id
), turns AS (
    SELECT *, lag(last_contact) OVER track AS began, heading - lag(heading) OVER track AS change,
           CASE WHEN change > 180 THEN change - 360 WHEN change < -179 THEN change + 360 ELSE change END AS turn,
           if(abs(turn) >= 20 AND last_contact - began <= 180, sign(turn), 0) AS side
    FROM points
    WINDOW track AS (PARTITION BY icao24 ORDER BY last_contact)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY last_contact)
              - row_number() OVER (PARTITION BY icao24, side ORDER BY last_contact) AS run
    FROM turns
)
SELECT icao24, min(began) AS start_contact, max(last_contact) AS end_contact, count(*) AS turn_count,
       sum(turn)::BIGINT AS total_turn
FROM numbered
WHERE side <> 0
GROUP BY icao24, side, run
HAVING abs(total_turn) >= 300
