SELECT date_trunc('week', game_time)::DATE + 7 AS execution_date,
       CASE inning_half WHEN 'top' THEN home_team_id WHEN 'bottom' THEN away_team_id END AS team_id,
       count(DISTINCT game_pk) AS game_count,
       count(DISTINCT pitcher_id) AS pitcher_count,
       count(*) AS pitch_count,
       avg(start_speed) FILTER (pitch_type IN ('SI', 'FF', 'FC')) AS avg_fastball_speed,
       sum(target) AS run_value
FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
JOIN {{current_games}} USING (game_pk)
WHERE team_id IS NOT NULL
GROUP BY 1, 2
