WITH excesses AS (
    SELECT pitcher_id, year, target - avg(target) OVER (PARTITION BY year) AS excess
    FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
    WHERE pitcher_id IS NOT NULL AND year IS NOT NULL AND target IS NOT NULL
), projected AS (
    SELECT pitcher_id, year + age AS year, count(*) AS earlier_pitches,
           100 * sum(weight * excess) / (sum(weight) + 1000) AS projected_per_100
    FROM excesses, (VALUES (1, 1.0), (2, 0.8), (3, 0.6)) AS weights(age, weight)
    GROUP BY 1, 2
), actual AS (
    SELECT pitcher_id, year, 100 * avg(excess) AS actual_per_100 FROM excesses GROUP BY 1, 2
)
SELECT * FROM projected LEFT JOIN actual USING (pitcher_id, year)
