WITH figures AS {{season_figures}}
SELECT statistic, count(*) AS pair_count,
       avg(abs(later.figure - earlier.figure)) AS mean_change,
       nullif(corr(later.figure, earlier.figure), 'NaN') AS correlation
FROM figures AS later JOIN figures AS earlier USING (pitcher_id, statistic)
WHERE later.year = earlier.year + 1
GROUP BY statistic
