WITH centred AS (
    SELECT *, median(reading) OVER peers AS median_value, count(*) OVER peers AS readings
    FROM (SELECT DISTINCT * FROM pitches)
    UNPIVOT (reading FOR measure IN (start_speed, spin_rate, extension, ax, az, x0, z0))
    WHERE pitcher_id IS NOT NULL AND game_date IS NOT NULL AND pitch_type IS NOT NULL
    WINDOW peers AS (PARTITION BY pitcher_id, year(game_date), pitch_type, measure)
), spread AS (
    SELECT pitch_id, measure, reading, median_value,
           median(abs(reading - median_value)) OVER (
               PARTITION BY pitcher_id, year(game_date), pitch_type, measure) AS mad
    FROM centred
    WHERE readings >= 20
)
SELECT *, (reading - median_value) / (1.4826 * mad) AS score
FROM spread
WHERE mad > 0 AND abs(score) > 5
