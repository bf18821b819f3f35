SELECT * EXCLUDE (message_id, broker_time, arrival) FROM (${decoded_messages})
