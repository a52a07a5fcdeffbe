-- The Mondays on which a run is due.
SELECT monday::DATE AS execution_date
FROM generate_series(TIMESTAMP '2022-05-02', TIMESTAMP '2024-12-30', INTERVAL 7 DAY) AS runs(monday)
