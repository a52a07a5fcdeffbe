WITH gaps AS (
    SELECT home_team_id, pitcher_id, year(game_date)::INT AS year,
           start_speed - avg(start_speed) OVER (
               PARTITION BY pitcher_id, pitch_type, year(game_date) ORDER BY home_team_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS gap
    FROM {{timed_fastballs}}
    JOIN {{current_games}} USING (game_pk)
    WHERE home_team_id IS NOT NULL
)
SELECT home_team_id, year,
       count(*) AS pitch_count,
       count(DISTINCT pitcher_id) AS pitcher_count,
       avg(gap) AS speed_bias
FROM gaps
WHERE gap IS NOT NULL
GROUP BY home_team_id, year
