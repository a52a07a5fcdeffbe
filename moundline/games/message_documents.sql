-- Every message with its value as JSON, null unless that is a well-formed object.
WITH decoded AS (SELECT *, try(decode(msg_value)::JSON) AS content FROM game_messages)
SELECT topic, msg_partition, msg_offset, msg_value,
       make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
       CASE WHEN json_type(content) = 'OBJECT' THEN content END AS game
FROM decoded
