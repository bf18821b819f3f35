SELECT topic_partition, count(*) FILTER (is_kept) AS kept_count, count(*) FILTER (NOT is_kept) AS removed_count,
       coalesce(sum(octet_length(payload)) FILTER (is_kept), 0)::BIGINT AS kept_bytes,
       min(msg_offset) FILTER (is_kept) AS first_offset,
       make_timestamp(min(epoch_us(broker_time)) FILTER (is_kept)) AS oldest_time
FROM (SELECT *, epoch_us(broker_time) >= epoch_us(TIMESTAMP '2024-03-02 12:00:00') AS is_kept FROM flight_messages)
GROUP BY ALL
