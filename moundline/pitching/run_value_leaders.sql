SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY round(100 * avg(target), 9), pitcher_id)::INT AS place,
       pitcher_id,
       count(*) AS pitch_count,
       sum(target) AS run_value,
       100 * avg(target) AS run_value_per_100
FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
WHERE pitcher_id IS NOT NULL AND year IS NOT NULL AND target IS NOT NULL
GROUP BY year, pitcher_id
HAVING count(*) >= 50
QUALIFY place <= 10
