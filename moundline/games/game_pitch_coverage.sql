SELECT game_pk, game_time,
       count(DISTINCT pitch_id) AS pitch_count,
       min(game_date) AS first_pitch_date,
       max(game_date) AS last_pitch_date,
       CASE WHEN game_time IS NULL THEN 'no_game'
            WHEN count(pitch_id) = 0 THEN 'no_pitches'
            WHEN bool_or(game_time::DATE - game_date NOT IN (0, 1)) THEN 'date_mismatch'
            ELSE 'covered' END AS coverage
FROM {{current_games}}
FULL JOIN pitches USING (game_pk)
WHERE game_pk IS NOT NULL
GROUP BY game_pk, game_time
