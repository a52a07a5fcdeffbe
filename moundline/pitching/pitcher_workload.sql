WITH days AS (
    SELECT pitcher_id, game_date,
           count(DISTINCT pitch_id) AS pitch_count,
           game_date - row_number() OVER (PARTITION BY pitcher_id ORDER BY game_date)::INT AS streak
    FROM pitches
    WHERE pitcher_id IS NOT NULL AND game_date IS NOT NULL
    GROUP BY pitcher_id, game_date
)
SELECT d.pitcher_id, d.game_date, d.pitch_count,
       (d.game_date - max(e.game_date) - 1)::INT AS rest_days,
       coalesce(sum(e.pitch_count) FILTER (d.game_date - e.game_date <= 7), 0)::BIGINT
           AS pitches_prior_7,
       coalesce(sum(e.pitch_count) FILTER (d.game_date - e.game_date <= 28), 0)::BIGINT
           AS pitches_prior_28,
       (1 + count(*) FILTER (e.streak = d.streak))::INT AS streak_days
FROM days AS d
LEFT JOIN days AS e ON e.pitcher_id = d.pitcher_id AND e.game_date < d.game_date
GROUP BY d.pitcher_id, d.game_date, d.pitch_count
