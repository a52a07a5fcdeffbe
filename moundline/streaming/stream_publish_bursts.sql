WITH pauses AS (
    SELECT *, msg_timestamp - lag(msg_timestamp) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_timestamp) AS pause
    FROM {{message_documents}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND) OVER (
        PARTITION BY topic, msg_partition ORDER BY msg_timestamp) AS burst
    FROM pauses
)
SELECT topic, msg_partition, min(msg_timestamp) AS burst_start, max(msg_timestamp) AS burst_end,
       count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM numbered
GROUP BY topic, msg_partition, burst
