SELECT * EXCLUDE (broker_time, arrival)
FROM (${decoded_messages})
WHERE icao24 IS NOT NULL AND arrival - last_contact BETWEEN 0 AND 600
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY broker_time, message_id) = 1
