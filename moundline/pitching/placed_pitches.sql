-- The pitches whose place in their game is known, counted once, with their run values.
SELECT DISTINCT *
FROM {{pitches_with_target}}
WHERE game_pk IS NOT NULL AND at_bat IS NOT NULL AND pitch_number IS NOT NULL
