-- Every message, with its payload as `doc` if that is one complete UTF-8 JSON object.
SELECT * EXCLUDE (text) REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
       epoch_us(broker_time) // 1000000 AS arrival,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (SELECT *, try(decode(payload)) AS text FROM flight_messages)
