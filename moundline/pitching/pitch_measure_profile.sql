SELECT year(game_date)::INT AS year, measure,
       count(*) AS row_count,
       count(*) - count(reading) AS null_count,
       count(DISTINCT reading) AS distinct_count,
       min(reading) AS min_value,
       max(reading) AS max_value,
       favg(reading) AS mean_value,
       median(reading) AS median_value,
       stddev_samp(reading) AS stddev_value
FROM pitches
UNPIVOT INCLUDE NULLS (
    reading FOR measure IN (start_speed, spin_rate, extension, ax, az, x0, z0, vx0, vy0, vz0))
GROUP BY 1, 2
