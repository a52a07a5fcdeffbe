WITH flown AS (
    SELECT DISTINCT pitch_id, pitcher_id, batter_id, outcome, whiff,
           CASE WHEN vy0 < 0 THEN -50.5 / vy0 END AS t,
           x0 + vx0 * t + ax * t * t / 2 AS x,
           z0 + vz0 * t + az * t * t / 2 AS z
    FROM {{pitches_with_outcome}}
)
SELECT pitch_id, pitcher_id, batter_id,
       CASE WHEN isfinite(x) AND isfinite(z) THEN x END AS plate_x,
       CASE WHEN isfinite(x) AND isfinite(z) THEN z END AS plate_z,
       round(plate_x, 9) BETWEEN -0.83 AND 0.83 AND round(plate_z, 9) BETWEEN 1.5 AND 3.5 AS in_zone,
       CASE WHEN in_zone IS NULL THEN NULL
            WHEN whiff IS NOT NULL THEN if(in_zone, 'zone_swing', 'chase')
            WHEN outcome = 'called_strike' THEN if(in_zone, 'right_strike', 'extra_strike')
            WHEN outcome = 'ball' THEN if(in_zone, 'missed_strike', 'right_ball') END AS judgment
FROM flown
