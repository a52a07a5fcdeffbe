SELECT pitcher_id, year, pitch_type,
       count(*) AS pitch_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pitcher_id, year) AS usage_share,
       avg(start_speed) AS avg_speed,
       avg(spin_rate) AS avg_spin_rate,
       avg(speed_diff) AS avg_speed_diff,
       avg(az_diff) AS avg_az_diff,
       avg(ax_diff) AS avg_ax_diff,
       100 * avg(target) AS run_value_per_100,
       avg((outcome = 'swinging_strike')::INT)
           FILTER (outcome IN ('swinging_strike', 'foul', 'hit_into_play')) AS whiff_rate
FROM (SELECT DISTINCT * FROM {{pitches_with_features}})
WHERE pitcher_id IS NOT NULL AND year IS NOT NULL
GROUP BY pitcher_id, year, pitch_type
