-- For each day of a pitcher, the main fastball among their earlier pitches of that season.
WITH history AS (
    SELECT today.pitcher_id, today.game_date, earlier.pitch_type,
           count(*) AS pitch_count,
           avg(start_speed) AS avg_fastball_speed,
           avg(az) AS avg_fastball_az,
           avg(CASE WHEN pitcher_hand = 'L' THEN -ax ELSE ax END) AS avg_fastball_ax
    FROM (SELECT DISTINCT pitcher_id, game_date FROM pitches) AS today
    JOIN pitches AS earlier
        ON earlier.pitcher_id = today.pitcher_id AND earlier.game_date < today.game_date
        AND year(earlier.game_date) = year(today.game_date)
    WHERE earlier.pitch_type IN ('SI', 'FF', 'FC')
    GROUP BY 1, 2, 3
), rated AS (
    SELECT *, avg_fastball_speed + 1e-9 >= max(avg_fastball_speed) OVER (
        PARTITION BY pitcher_id, game_date, pitch_count) AS fastest
    FROM history
)
SELECT * EXCLUDE (fastest)
FROM rated
QUALIFY row_number() OVER (
    PARTITION BY pitcher_id, game_date
    ORDER BY pitch_count DESC, fastest DESC NULLS LAST, pitch_type) = 1
