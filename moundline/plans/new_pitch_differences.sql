-- The pitches that arrived from 2024-04-15 on, measured against what was known before that day.
WITH known AS (
    SELECT * FROM pitches WHERE epoch_us(loaded_at) < epoch_us(DATE '2024-04-15')
), seasons AS (
    WITH pitches AS (SELECT * FROM known) SELECT * FROM {{fastball_baselines}} WHERE is_main
), maxima AS (
    SELECT pitcher_id, true AS found, max(start_speed) AS speed, max(az) AS az,
           max(if(pitcher_hand = 'L', -ax, ax)) AS ax
    FROM known
    GROUP BY pitcher_id
)
SELECT DISTINCT pitch_id,
       CASE WHEN s.is_main THEN 'season' WHEN m.found THEN 'maxima' ELSE 'none' END AS baseline_source,
       p.start_speed - coalesce(s.avg_fastball_speed, m.speed) AS speed_diff,
       p.az - coalesce(s.avg_fastball_az, m.az) AS az_diff,
       abs(if(pitcher_hand = 'L', -p.ax, p.ax) - coalesce(s.avg_fastball_ax, m.ax)) AS ax_diff,
       list_count([speed_diff, az_diff, ax_diff, x0, z0, vx0, vy0, vz0]) = 8 AS scored
FROM pitches AS p
ANTI JOIN known USING (pitch_id)
LEFT JOIN seasons AS s ON s.pitcher_id = p.pitcher_id AND s.year = year(p.game_date)
LEFT JOIN maxima AS m ON m.pitcher_id IS NOT DISTINCT FROM p.pitcher_id
