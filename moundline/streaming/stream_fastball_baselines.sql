SELECT * EXCLUDE (is_main) FROM {{fastball_baselines}} WHERE is_main
