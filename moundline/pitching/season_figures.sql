-- Four statistics of each pitcher's season with at least fifty pitches, one per row.
UNPIVOT (
    SELECT pitcher_id, year,
           avg(start_speed) FILTER (pitch_type IN ('SI', 'FF', 'FC')) AS fastball_speed,
           avg(spin_rate) FILTER (pitch_type IN ('SI', 'FF', 'FC')) AS fastball_spin,
           avg(whiff) AS whiff_rate,
           100 * avg(target) AS run_value_per_100
    FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
    WHERE pitcher_id IS NOT NULL AND year IS NOT NULL
    GROUP BY pitcher_id, year
    HAVING count(*) >= 50
)
ON COLUMNS(* EXCLUDE (pitcher_id, year)) INTO NAME statistic VALUE figure
