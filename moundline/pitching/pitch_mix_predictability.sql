WITH shares AS (
    SELECT pitcher_id, year, balls, strikes,
           count(*) OVER (PARTITION BY pitcher_id, year, pitch_type)
               / count(*) OVER (PARTITION BY pitcher_id, year) AS overall,
           count(*) OVER (PARTITION BY pitcher_id, year, balls, strikes, pitch_type)
               / count(*) OVER (PARTITION BY pitcher_id, year, balls, strikes) AS in_count
    FROM (SELECT DISTINCT * FROM {{pitches_with_outcome}})
    WHERE pitcher_id IS NOT NULL AND year IS NOT NULL
      AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
      AND pitch_type IN ('SI', 'FF', 'FC', 'SL', 'ST', 'CU', 'CH', 'FS')
), guesses AS (
    SELECT *, max(in_count) OVER (PARTITION BY pitcher_id, year, balls, strikes) AS best FROM shares
)
SELECT pitcher_id, year, count(*) AS pitch_count,
       avg(-log2(overall)) AS entropy,
       avg(-log2(in_count)) AS entropy_given_count,
       avg(best) AS best_guess_rate
FROM guesses
GROUP BY pitcher_id, year
