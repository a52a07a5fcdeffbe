WITH pairs AS (
    SELECT to_json(delivered) AS delivered, to_json(revised) AS revised
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM pitches) AS delivered
    JOIN {{pitch_revisions_merge}} AS revised ON revised.pitch_id = delivered.pitch_id
    WHERE revision_id IS NOT NULL
), cells AS (
    SELECT field, delivered ->> field AS was, revised ->> field AS becomes
    FROM (SELECT *, unnest(json_keys(delivered)) AS field FROM pairs)
), shifts AS (
    SELECT *,
           CASE WHEN field IN ('start_speed', 'spin_rate', 'extension', 'ax', 'az', 'x0', 'z0',
                               'vx0', 'vy0', 'vz0')
                THEN try_cast(becomes AS DOUBLE) - try_cast(was AS DOUBLE) END AS shift
    FROM cells
)
SELECT field,
       count(was || becomes) AS changed_count,
       count(*) FILTER (was IS NULL) AS filled_count,
       count(*) FILTER (becomes IS NULL) AS cleared_count,
       avg(shift) AS mean_shift
FROM shifts
WHERE was IS DISTINCT FROM becomes AND shift IS DISTINCT FROM 0
GROUP BY field
