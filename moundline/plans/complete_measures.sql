-- The pitches that have all measures of pitching_data. Their ids there are open.
SELECT *
FROM (SELECT pitch_id, start_speed, spin_rate, extension, az, ax, x0, z0,
             speed_diff, az_diff, ax_diff, target AS delta_run_value
      FROM {{pitches_with_features}})
WHERE COLUMNS(*) IS NOT NULL
