SELECT pitch_id, outcome, delta_run_exp, delta_run_exp_des, target
FROM {{pitches_with_target}}
