-- A lateral subquery: the limits that the outer state breaks.
SELECT * FROM (
    SELECT unnest(['HIGH_ALTITUDE', 'LOW_ALTITUDE', 'HIGH_SPEED', 'HIGH_VERTICAL_RATE']) AS anomaly_type,
           unnest([baro_altitude - 15000, -500 - baro_altitude, velocity - 340, abs(vertical_rate) - 30]) AS excess,
           unnest([15000, 500, 340, 30]) AS limit_size
) WHERE excess > 0
