-- Every pitch with its looked-up run values.
SELECT p.*,
       by_event.delta_run_exp,
       by_outcome.delta_run_exp AS delta_run_exp_des,
       coalesce(by_event.delta_run_exp, by_outcome.delta_run_exp) AS target
FROM {{pitches_with_outcome}} AS p
LEFT JOIN run_values AS by_event
    ON by_event.event = p.event_type AND by_event.balls = p.balls AND by_event.strikes = p.strikes
LEFT JOIN run_values AS by_outcome
    ON by_outcome.event = p.outcome AND by_outcome.balls = p.balls AND by_outcome.strikes = p.strikes
