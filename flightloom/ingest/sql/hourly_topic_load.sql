WITH hours AS (
    SELECT topic_partition, date_trunc('hour', make_timestamp(epoch_us(broker_time))) AS hour_start,
           count(*) AS message_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM flight_messages
    GROUP BY ALL
)
SELECT *, message_count / sum(message_count) OVER (PARTITION BY hour_start) AS topic_share,
       (sum(payload_bytes) OVER week)::BIGINT AS retained_bytes, retained_bytes > 10 * 2 ** 30 AS over_size_limit
FROM hours
WINDOW week AS (PARTITION BY topic_partition ORDER BY hour_start RANGE INTERVAL 167 HOURS PRECEDING)
