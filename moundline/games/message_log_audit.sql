WITH steps AS (
    SELECT *,
           msg_offset - lag(msg_offset) OVER w AS step,
           epoch_us(max(msg_timestamp) OVER w) - epoch_us(msg_timestamp) AS micros_late
    FROM {{message_documents}}
    WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition,
       count(*) AS message_count,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count,
       count(*) FILTER (micros_late > 0) AS late_count,
       max(micros_late) // 1000000 AS max_late_seconds,
       count(*) FILTER (game IS NULL) AS corrupt_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM steps
GROUP BY topic, msg_partition
