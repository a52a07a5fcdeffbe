WITH sendings AS (
    SELECT game_pk, min(msg_timestamp) AS first_seen, count(*) AS message_count
    FROM {{parse_game_messages}}
    WHERE status = 'ok'
    GROUP BY game_pk
)
SELECT * EXCLUDE (msg_partition, msg_offset) FROM {{current_games}} JOIN sendings USING (game_pk)
