SELECT play_description, outcome,
       outcome IS DISTINCT FROM play_description AS known,
       count(*) AS pitch_count
FROM {{pitches_with_outcome}}
GROUP BY play_description, outcome
