SELECT year(game_date)::INT AS year, month(game_date)::INT AS month,
       count(*) AS pitch_count,
       count(*) FILTER (known.pitch_type IS NULL) AS no_history_count,
       count(*) FILTER (known.pitch_type <> final.pitch_type) AS other_fastball_count,
       avg(abs(known.avg_fastball_speed - final.avg_fastball_speed)) AS speed_gap
FROM pitches
LEFT JOIN {{known_fastballs}} AS known USING (pitcher_id, game_date)
LEFT JOIN {{fastball_baselines}} AS final
    ON final.is_main AND final.pitcher_id = pitches.pitcher_id AND final.year = year(game_date)
WHERE pitches.pitcher_id IS NOT NULL AND game_date IS NOT NULL
GROUP BY 1, 2
