-- Every pitch, mirrored, with its run value, its baselines and its differences from them.
WITH mirrored AS (
    SELECT * REPLACE (CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END AS ax,
                      CASE WHEN pitcher_hand = 'L' THEN x0 ELSE -x0 END AS x0)
    FROM {{pitches_with_target}}
), compared AS (
    SELECT p.*,
           f.pitch_type AS baseline_type,
           coalesce(f.avg_fastball_speed, max(p.start_speed) OVER career) AS avg_fastball_speed,
           coalesce(f.avg_fastball_az, max(p.az) OVER career) AS avg_fastball_az,
           coalesce(f.avg_fastball_ax, max(p.ax) OVER career) AS avg_fastball_ax,
           f.avg_fastball_speed + f.avg_fastball_az + f.avg_fastball_ax IS NULL AS uses_fallback
    FROM mirrored AS p
    LEFT JOIN {{fastball_baselines}} AS f
        ON f.is_main AND f.pitcher_id = p.pitcher_id AND f.year = p.year
    WINDOW career AS (PARTITION BY p.pitcher_id)
)
SELECT *,
       start_speed - avg_fastball_speed AS speed_diff,
       az - avg_fastball_az AS az_diff,
       abs(ax - avg_fastball_ax) AS ax_diff
FROM compared
