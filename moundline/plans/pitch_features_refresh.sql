-- The features computed afresh, with the revised pitches in place of the delivered ones.
WITH revised AS {{pitch_revisions_merge}}
SELECT pitch_id, pitcher_id, year, avg_fastball_speed, speed_diff, az_diff, ax_diff
FROM (WITH pitches AS (SELECT * FROM revised) SELECT * FROM {{pitch_features}})
