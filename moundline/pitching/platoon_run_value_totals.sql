WITH faced AS (
    SELECT DISTINCT *,
           CASE WHEN (pitcher_hand IN ('L', 'R') AND batter_hand IN ('L', 'R')) IS NOT TRUE
                    THEN 'unknown'
                WHEN pitcher_hand = batter_hand THEN 'same'
                ELSE 'opposite' END AS matchup
    FROM {{pitches_with_target}}
)
SELECT grouping(year, pitch_type, matchup)::INT AS totalled, year, pitch_type, matchup,
       count(*) AS pitch_count,
       count(DISTINCT pitcher_id) AS pitcher_count,
       100 * avg(target) AS run_value_per_100
FROM faced
GROUP BY CUBE (year, pitch_type, matchup)
HAVING count(*) > 0
