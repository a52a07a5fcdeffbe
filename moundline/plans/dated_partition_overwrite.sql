WITH dated AS (
    SELECT pitch_id, make_timestamp(epoch_us(loaded_at)) AS arrived,
           date_trunc('week', game_date)::DATE + 7 AS execution_date
    FROM pitches
)
SELECT execution_date, count(*) AS row_count, count(DISTINCT pitch_id) AS pitch_count,
       max(arrived) AS last_loaded_at
FROM dated
WHERE arrived < execution_date OR execution_date = DATE '2024-07-08'
GROUP BY execution_date
