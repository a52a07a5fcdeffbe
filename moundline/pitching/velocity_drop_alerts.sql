WITH outings AS (
    SELECT pitcher_id, pitch_type, game_date, count(*) AS pitch_count, avg(start_speed) AS avg_speed
    FROM {{timed_fastballs}}
    GROUP BY 1, 2, 3
    HAVING count(*) >= 3
)
SELECT pitcher_id, pitch_type, game_date, pitch_count,
       count(*) OVER recent::INT AS recent_outings,
       avg_speed,
       avg(avg_speed) OVER recent AS recent_speed,
       recent_speed - avg_speed AS speed_drop
FROM outings
WINDOW recent AS (
    PARTITION BY pitcher_id, pitch_type ORDER BY game_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY recent_outings >= 2 AND round(speed_drop, 9) >= 1.5
