SELECT pitcher_id, year, count(*) AS pitch_count, baseline_type,
       avg_fastball_speed, avg_fastball_az, avg_fastball_ax, uses_fallback
FROM {{pitches_with_features}}
GROUP BY ALL
