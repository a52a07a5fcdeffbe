SELECT DISTINCT game_pk, game_time, away_team_id, home_team_id,
       date_trunc('week', game_time)::DATE + 7 AS execution_date
FROM {{parse_game_messages}}
WHERE status = 'ok'
