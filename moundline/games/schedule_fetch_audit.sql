WITH listed AS (
    SELECT response_id, count(*) AS games FROM {{game_objects}} GROUP BY response_id
), judged AS (
    SELECT execution_date, fetched_at, games,
           try_cast(regexp_extract(document -> '$.totalGames', '^-?\d+$') AS HUGEINT) AS stated,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN document IS NULL THEN 'unreadable'
                WHEN games IS NULL THEN 'empty'
                ELSE 'filled' END AS result
    FROM {{response_documents}}
    LEFT JOIN listed USING (response_id)
)
SELECT execution_date,
       count(*) FILTER (result = 'failed') AS failed_count,
       count(*) FILTER (result = 'unreadable') AS unreadable_count,
       count(*) FILTER (result = 'empty') AS empty_count,
       count(*) FILTER (result = 'filled') AS filled_count,
       coalesce(sum(games), 0)::BIGINT AS games_listed,
       count(*) FILTER (stated <> coalesce(games, 0)) AS miscounted_count,
       max(fetched_at) AS last_fetched_at
FROM {{scheduled_runs}}
LEFT JOIN judged USING (execution_date)
GROUP BY execution_date
