WITH entries AS (SELECT * FROM {{run_value_csv_ingest}} WHERE status = 'ok'),
revalued AS (
    SELECT edition.file_name, p.target,
           coalesce(by_event.delta_run_exp, by_outcome.delta_run_exp) AS new_target
    FROM (SELECT DISTINCT file_name FROM run_value_lines) AS edition
    LEFT JOIN {{pitches_with_target}} AS p ON true
    LEFT JOIN entries AS by_event
        ON by_event.file_name = edition.file_name AND by_event.event = p.event_type
        AND by_event.balls = p.balls AND by_event.strikes = p.strikes
    LEFT JOIN entries AS by_outcome
        ON by_outcome.file_name = edition.file_name AND by_outcome.event = p.outcome
        AND by_outcome.balls = p.balls AND by_outcome.strikes = p.strikes
)
SELECT file_name,
       count(*) FILTER (target = new_target) AS same_count,
       count(*) FILTER (target <> new_target) AS changed_count,
       count(new_target) FILTER (target IS NULL) AS gained_count,
       count(target) FILTER (new_target IS NULL) AS lost_count,
       avg(abs(new_target - target)) AS mean_change
FROM revalued
GROUP BY file_name
