-- Without the processing time.
SELECT event_id, icao24, callsign, origin_country, longitude, latitude, altitude_km, speed_kmh, flight_phase,
       coalesce(baro_altitude > 15000 OR baro_altitude < -500 OR velocity > 340 OR abs(vertical_rate) > 30, false)
           AS is_anomaly,
       flight_date AS ingestion_date
FROM (${described_states})
