SELECT *,
       50 * (rank() OVER rising - 1 + count(*) OVER rising)
           / count(*) OVER (PARTITION BY year, statistic) AS percentile
FROM {{season_figures}}
WINDOW rising AS (PARTITION BY year, statistic ORDER BY round(figure, 9))
