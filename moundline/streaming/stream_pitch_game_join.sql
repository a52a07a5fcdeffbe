SELECT DISTINCT pitch_id, game_pk, pitcher_id, game_time, away_team_id, home_team_id
FROM pitches JOIN {{parse_game_messages}} USING (game_pk)
WHERE status = 'ok'
  AND abs(epoch_us(loaded_at) - epoch_us(msg_timestamp)) <= epoch_us(INTERVAL 192 HOUR)
