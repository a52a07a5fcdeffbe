SELECT pitch_id,
       known.pitch_type AS baseline_type,
       coalesce(pitch_count, 0) AS baseline_count,
       start_speed - avg_fastball_speed AS speed_diff,
       az - avg_fastball_az AS az_diff,
       abs(CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END - avg_fastball_ax) AS ax_diff
FROM pitches LEFT JOIN {{known_fastballs}} AS known USING (pitcher_id, game_date)
