WITH dated AS (
    SELECT DISTINCT pitch_id, game_pk, pitcher_id,
           make_timestamp(epoch_us(loaded_at)) AS arrived,
           date_trunc('week', game_date)::DATE + 7 AS execution_date,
           arrived::DATE - execution_date AS days_late
    FROM pitches
    WHERE game_date IS NOT NULL
)
SELECT execution_date,
       count(*) AS pitch_count,
       count(*) FILTER (days_late > 0) AS late_count,
       count(DISTINCT game_pk) FILTER (days_late > 0) AS late_games,
       count(DISTINCT pitcher_id) FILTER (days_late > 0) AS late_pitchers,
       greatest(max(days_late), 0)::INT AS max_days_late,
       max(arrived) AS complete_at
FROM dated
GROUP BY execution_date
