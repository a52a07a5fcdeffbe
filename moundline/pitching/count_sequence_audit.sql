WITH neighbours AS (
    SELECT *,
           lag(pitch_number::BIGINT) OVER w AS last_number, lag(outcome) OVER w AS last_outcome,
           lag(balls) OVER w AS last_balls, lag(strikes) OVER w AS last_strikes
    FROM {{placed_pitches}}
    WINDOW w AS (PARTITION BY game_pk, at_bat ORDER BY pitch_number, pitch_id)
), judged AS (
    SELECT *,
           CASE WHEN last_number IS NULL THEN [0, 0]
                WHEN (last_balls BETWEEN 0 AND 3 AND last_strikes BETWEEN 0 AND 2) IS NOT TRUE
                    THEN NULL
                WHEN last_outcome = 'ball' THEN [last_balls + 1, last_strikes]
                WHEN last_outcome = 'foul' AND last_strikes = 2 THEN [last_balls, 2]
                WHEN last_outcome IN ('called_strike', 'swinging_strike', 'foul')
                    THEN [last_balls, last_strikes + 1] END AS expected,
           CASE WHEN pitch_number <> coalesce(last_number, 0) + 1 THEN 'sequence_break'
                WHEN (balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2) IS NOT TRUE THEN 'bad_count'
                WHEN balls <> expected[1] OR strikes <> expected[2] THEN 'wrong_count' END AS problem
    FROM neighbours
)
SELECT pitch_id, game_pk, at_bat, pitch_number, problem,
       CASE WHEN problem = 'wrong_count' THEN expected[1] END AS expected_balls,
       CASE WHEN problem = 'wrong_count' THEN expected[2] END AS expected_strikes
FROM judged
WHERE problem IS NOT NULL
