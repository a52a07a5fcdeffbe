-- The fastballs that have a pitcher, a date and a speed, counted once.
SELECT DISTINCT *
FROM pitches
WHERE pitch_type IN ('SI', 'FF', 'FC')
  AND pitcher_id IS NOT NULL AND game_date IS NOT NULL AND start_speed IS NOT NULL
