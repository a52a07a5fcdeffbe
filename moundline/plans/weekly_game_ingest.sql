SELECT DATE '2024-07-08' AS execution_date, * EXCLUDE (msg_timestamp, status)
FROM {{parse_game_messages}}
WHERE status = 'ok' AND game_time::DATE BETWEEN DATE '2024-07-01' AND DATE '2024-07-07'
