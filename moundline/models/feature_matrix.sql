SELECT pitch_id, pitcher_id, year, pitch_type,
       [speed_diff, az_diff, ax_diff, start_speed, x0, z0, ax, az, vx0, vy0, vz0] AS features,
       target
FROM {{pitches_with_features}}
WHERE list_count(features) = 11 AND target IS NOT NULL
