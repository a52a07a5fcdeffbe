-- Each group's mean speed difference as it is, and with all fastballs one mph faster.
WITH faster AS (
    SELECT * REPLACE (start_speed + if(pitch_type IN ('SI', 'FF', 'FC'), 1, 0) AS start_speed)
    FROM pitches
)
SELECT pitcher_id, year, pitch_type,
       count(*) FILTER (NOT imagined) AS pitch_count,
       avg(features[1]) FILTER (NOT imagined) AS mean_speed_diff,
       avg(features[1]) FILTER (imagined) AS scenario_speed_diff
FROM (SELECT *, false AS imagined FROM {{feature_matrix}}
      UNION ALL
      SELECT *, true FROM (WITH pitches AS (SELECT * FROM faster) SELECT * FROM {{feature_matrix}}))
GROUP BY pitcher_id, year, pitch_type
