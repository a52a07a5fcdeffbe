WITH gaps AS (
    SELECT event_type, outcome, balls, strikes,
           count(*) AS pitch_count, min(game_date) AS first_date, max(game_date) AS last_date
    FROM {{pitches_with_target}}
    WHERE target IS NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *,
       CASE WHEN (balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2) IS NOT TRUE THEN 'bad_count'
            WHEN event_type IS NULL AND outcome IS NULL THEN 'no_label'
            WHEN EXISTS (FROM run_values AS v WHERE v.event IN (g.event_type, g.outcome)
                         AND v.balls = g.balls AND v.strikes = g.strikes) THEN 'null_value'
            WHEN EXISTS (FROM run_values AS v WHERE v.event IN (g.event_type, g.outcome))
                THEN 'missing_count'
            ELSE 'unknown_label' END AS reason
FROM gaps AS g
