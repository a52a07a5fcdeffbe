WITH used AS (
    SELECT p.balls, p.strikes, a.run_value,
           if(p.pitch_number = a.pitch_count, p.event_type, p.outcome) AS event,
           game_pk, at_bat, pitch_number
    FROM {{placed_pitches}} AS p
    JOIN {{plate_appearances}} AS a USING (game_pk, at_bat)
    WHERE a.is_complete AND a.run_value IS NOT NULL
    QUALIFY bool_and(coalesce(balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2, false))
        OVER (PARTITION BY game_pk, at_bat)
), valued AS (
    SELECT *, avg(run_value) OVER (PARTITION BY balls, strikes) AS count_value FROM used
), changed AS (
    SELECT *,
           coalesce(lead(count_value) OVER (PARTITION BY game_pk, at_bat ORDER BY pitch_number),
                    run_value) - count_value AS change
    FROM valued
)
SELECT event, balls, strikes, count(*) AS pitch_count, max(count_value) AS count_value,
       avg(change) AS delta_run_exp, max(run_values.delta_run_exp) AS current_value
FROM changed
LEFT JOIN run_values USING (event, balls, strikes)
WHERE event IS NOT NULL
GROUP BY event, balls, strikes
