SELECT pitch_id, pitcher_id, year, ax, x0, avg_fastball_speed, avg_fastball_az, avg_fastball_ax,
       speed_diff, az_diff, ax_diff
FROM {{pitches_with_features}}
