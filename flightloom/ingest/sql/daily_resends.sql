WITH copies AS (
    SELECT *, row_number() OVER same > 1 AS is_extra, row_number() OVER same = 2 AS is_first_extra,
           first(broker_time::DATE) OVER same AS message_date, arrival - first(arrival) OVER same AS delay
    FROM (${message_objects})
    WHERE octet_length(payload) > 0
    WINDOW same AS (PARTITION BY payload ORDER BY broker_time, message_id)
)
SELECT message_date, count(DISTINCT payload) AS distinct_payloads, count(*) FILTER (is_first_extra) AS resent_payloads,
       count(*) FILTER (is_extra) AS extra_messages, sum(if(is_extra, octet_length(payload), 0))::BIGINT AS extra_bytes,
       max(delay) AS longest_delay_seconds
FROM copies
GROUP BY message_date
