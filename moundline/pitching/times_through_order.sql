WITH numbered AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY pitcher_id, game_pk, batter_id ORDER BY at_bat)::INT AS meeting
    FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
    WHERE COLUMNS(['pitcher_id', 'game_pk', 'batter_id', 'at_bat']) IS NOT NULL
)
SELECT pitcher_id, meeting,
       count(DISTINCT (game_pk, batter_id)) AS appearance_count,
       count(*) AS pitch_count,
       avg(whiff) AS whiff_rate,
       100 * avg(target) AS run_value_per_100
FROM numbered
GROUP BY pitcher_id, meeting
