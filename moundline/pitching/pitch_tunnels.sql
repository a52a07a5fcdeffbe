WITH flights AS (
    SELECT *,
           [{x: x0 + vx0 * t + ax * t * t / 2, z: z0 + vz0 * t + az * t * t / 2}
            FOR t IN [CASE WHEN vy0 < 0 THEN feet / -vy0 END FOR feet IN [0.0, 26.2, 48.6]]] AS spot
    FROM {{placed_pitches}}
), pairs AS (
    SELECT pitcher_id, lag(pitch_type) OVER w AS previous_type, pitch_type AS next_type,
           spot, lag(spot) OVER w AS earlier
    FROM flights
    WINDOW w AS (PARTITION BY game_pk, at_bat ORDER BY pitch_number, pitch_id)
    QUALIFY pitch_number::BIGINT - lag(pitch_number) OVER w = 1
        AND pitcher_id = lag(pitcher_id) OVER w
), measured AS (
    SELECT *, [sqrt((spot[i].x - earlier[i].x) ** 2 + (spot[i].z - earlier[i].z) ** 2)
               FOR i IN [1, 2, 3]] AS gaps
    FROM pairs
)
SELECT pitcher_id, previous_type, next_type, count(*) AS pair_count,
       avg(gaps[1]) AS release_gap, avg(gaps[2]) AS decision_gap, avg(gaps[3]) AS plate_gap
FROM measured
WHERE previous_type IS NOT NULL AND next_type IS NOT NULL AND list_count(gaps) = 3
GROUP BY 1, 2, 3
