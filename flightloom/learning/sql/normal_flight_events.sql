SELECT DISTINCT event_id, baro_altitude, velocity, vertical_rate
FROM flight_states
WHERE NOT on_ground AND baro_altitude BETWEEN -500 AND 15000 AND velocity BETWEEN 0 AND 340
  AND vertical_rate BETWEEN -30 AND 30
