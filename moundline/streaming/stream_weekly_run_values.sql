SELECT pitcher_id, date_trunc('week', game_date)::DATE + 7 AS execution_date,
       count(*) AS pitch_count, count(target) AS valued_count, sum(target) AS run_value
FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
WHERE pitcher_id IS NOT NULL AND game_date IS NOT NULL
GROUP BY 1, 2
