WITH variables AS (
    SELECT *
    FROM unnest(['speed_diff', 'az_diff', 'ax_diff', 'start_speed', 'x0', 'z0', 'ax', 'az',
                 'vx0', 'vy0', 'vz0', 'target']) WITH ORDINALITY AS listed(name, pos)
), pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, readings[a.pos] AS x, readings[b.pos] AS y
    FROM variables AS a
    JOIN variables AS b ON a.pos < b.pos
    LEFT JOIN (SELECT list_append(features, target) AS readings FROM {{feature_matrix}}) ON true
)
SELECT variable_a, variable_b, count(x) AS row_count, covar_samp(x, y) AS covariance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY 1, 2
