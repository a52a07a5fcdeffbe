WITH types AS (
    SELECT pitcher_id, year(game_date)::INT AS year, pitch_type,
           count(*) AS pitch_count,
           avg(start_speed) AS avg_fastball_speed,
           avg(az) AS avg_fastball_az,
           avg(CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END) AS avg_fastball_ax
    FROM pitches
    WHERE pitch_type IN ('SI', 'FF', 'FC') AND pitcher_id IS NOT NULL AND game_date IS NOT NULL
    GROUP BY 1, 2, 3
), rated AS (
    SELECT *,
           avg_fastball_speed + 1e-9
               >= max(avg_fastball_speed) OVER (PARTITION BY pitcher_id, year, pitch_count) AS fastest
    FROM types
)
SELECT * EXCLUDE (fastest),
       row_number() OVER (
           PARTITION BY pitcher_id, year
           ORDER BY pitch_count DESC, fastest DESC NULLS LAST, pitch_type) = 1 AS is_main
FROM rated
