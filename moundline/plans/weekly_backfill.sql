WITH sent AS (
    SELECT execution_date, game_pk, date_trunc('week', game_time)::DATE + 7 AS keeping_run
    FROM {{game_objects}}
    JOIN {{scheduled_runs}} USING (execution_date)
), sent_counts AS (
    SELECT execution_date, count(*) AS messages_sent FROM sent GROUP BY 1
), kept_counts AS (
    SELECT keeping_run AS execution_date,
           count(*) AS messages_kept,
           count(DISTINCT game_pk) AS game_count
    FROM sent
    WHERE game_pk IS NOT NULL AND sent.execution_date <= keeping_run
    GROUP BY 1
)
SELECT execution_date, execution_date - 7 AS window_start, execution_date - 1 AS window_end,
       coalesce(messages_sent, 0) AS messages_sent,
       coalesce(messages_kept, 0) AS messages_kept,
       coalesce(game_count, 0) AS game_count
FROM {{scheduled_runs}}
LEFT JOIN sent_counts USING (execution_date)
LEFT JOIN kept_counts USING (execution_date)
