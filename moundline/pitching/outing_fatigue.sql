WITH staged AS (
    SELECT *,
           ceil(row_number() OVER (
               PARTITION BY pitcher_id, game_pk ORDER BY at_bat, pitch_number, pitch_id) / 15
           )::INT AS stage
    FROM {{placed_pitches}}
    WHERE pitcher_id IS NOT NULL
), opening AS (
    SELECT pitcher_id, game_pk, pitch_type, avg(start_speed) AS opening_speed
    FROM staged
    WHERE stage = 1 AND pitch_type IN ('SI', 'FF', 'FC')
    GROUP BY 1, 2, 3
)
SELECT pitcher_id, stage,
       count(DISTINCT game_pk) AS outing_count,
       count(*) AS pitch_count,
       avg(start_speed - opening_speed) AS avg_speed_change,
       avg(target) AS avg_run_value
FROM staged
LEFT JOIN opening USING (pitcher_id, game_pk, pitch_type)
GROUP BY pitcher_id, stage
