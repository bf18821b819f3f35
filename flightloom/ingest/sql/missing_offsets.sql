SELECT topic_partition, lag(msg_offset) OVER place + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS lost_count,
       make_timestamp(epoch_us(lag(broker_time) OVER place)) AS time_before,
       make_timestamp(epoch_us(broker_time)) AS time_after
FROM flight_messages
WINDOW place AS (PARTITION BY topic_partition ORDER BY msg_offset, broker_time)
QUALIFY lost_count > 0
