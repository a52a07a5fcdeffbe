WITH used AS (
    SELECT year, pitch_type, target FROM {{pitches_with_target}} WHERE target IS NOT NULL
), forecasts AS (
    SELECT year + 1 AS year, pitch_type, avg(target) AS forecast FROM used GROUP BY 1, 2
)
SELECT year, pitch_type, count(*) AS pitch_count, forecast,
       sqrt(avg((forecast - target) ** 2)) AS rmse,
       avg(abs(forecast - target)) AS mae,
       avg(forecast - target) AS bias
FROM used JOIN forecasts USING (year, pitch_type)
GROUP BY year, pitch_type, forecast
