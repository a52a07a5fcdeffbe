WITH pairs AS (
    SELECT pitcher_id, target,
           lag(pitch_type) OVER w AS previous_type,
           pitch_type AS next_type,
           start_speed - lag(start_speed) OVER w AS speed_change
    FROM {{placed_pitches}}
    WINDOW w AS (PARTITION BY game_pk, at_bat ORDER BY pitch_number, pitch_id)
    QUALIFY pitch_number::BIGINT - lag(pitch_number) OVER w = 1
        AND pitcher_id = lag(pitcher_id) OVER w
)
SELECT pitcher_id, previous_type, next_type,
       count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pitcher_id, previous_type) AS next_share,
       avg(speed_change) AS avg_speed_change,
       avg(target) AS avg_run_value
FROM pairs
WHERE previous_type IS NOT NULL AND next_type IS NOT NULL
GROUP BY pitcher_id, previous_type, next_type
