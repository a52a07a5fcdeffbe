-- The newest usable message of each game.
SELECT game_pk, game_time, away_team_id, away_team_name, home_team_id, home_team_name,
       msg_timestamp, msg_partition, msg_offset
FROM {{parse_game_messages}}
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY game_pk ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
