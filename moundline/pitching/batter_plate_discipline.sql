SELECT batter_id, year,
       CASE WHEN pitch_type IN ('SI', 'FF', 'FC') THEN 'fastball'
            WHEN pitch_type IN ('SL', 'ST', 'CU') THEN 'breaking'
            WHEN pitch_type IN ('CH', 'FS') THEN 'offspeed' END AS family,
       count(*) AS pitch_count,
       count(whiff) / count(*) AS swing_rate,
       avg(whiff) AS whiff_rate,
       100 * avg(target) AS run_value_per_100
FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
WHERE batter_id IS NOT NULL AND year IS NOT NULL AND family IS NOT NULL
  AND (whiff IS NOT NULL OR outcome IN ('ball', 'called_strike', 'hit_by_pitch'))
GROUP BY 1, 2, 3
