WITH mains AS (SELECT * FROM {{fastball_baselines}} WHERE is_main)
SELECT later.pitcher_id, later.year, later.pitch_type,
       earlier.pitch_type AS previous_type,
       later.pitch_type <> earlier.pitch_type AS type_changed,
       later.avg_fastball_speed - earlier.avg_fastball_speed AS speed_change,
       later.avg_fastball_az - earlier.avg_fastball_az AS az_change,
       later.avg_fastball_ax - earlier.avg_fastball_ax AS ax_change
FROM mains AS later
JOIN mains AS earlier ON earlier.pitcher_id = later.pitcher_id AND earlier.year = later.year - 1
