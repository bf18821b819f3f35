-- Without the event id, whose form is free.
SELECT * EXCLUDE (broker_time, arrival), arrival AS ingestion_timestamp,
       strftime(broker_time, '%Y-%m-%d') AS ingestion_date, strftime(broker_time, '%H') AS ingestion_hour
FROM (${decoded_messages})
