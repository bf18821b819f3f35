-- Without the detection time.
SELECT message_id, icao24, callsign, origin_country, make_timestamp(last_contact * 1000000) AS "timestamp",
       baro_altitude AS altitude, velocity AS speed, vertical_rate, anomaly_type,
       least(excess / limit_size, 1) AS confidence
FROM (${decoded_messages}), LATERAL (${broken_limits})
