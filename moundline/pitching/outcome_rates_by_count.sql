SELECT pitch_type, balls, strikes,
       count(*) AS pitch_count,
       count(*) FILTER (outcome = 'ball') / count(*) AS ball_rate,
       count(*) FILTER (outcome = 'called_strike') / count(*) AS called_strike_rate,
       count(*) FILTER (outcome = 'swinging_strike') / count(*) AS swinging_strike_rate,
       count(*) FILTER (outcome = 'foul') / count(*) AS foul_rate,
       count(*) FILTER (outcome = 'hit_into_play') / count(*) AS hit_into_play_rate,
       count(*) FILTER (outcome = 'hit_by_pitch') / count(*) AS hit_by_pitch_rate,
       count(*) FILTER (outcome IS NULL OR outcome NOT IN (
           'ball', 'called_strike', 'swinging_strike', 'foul', 'hit_into_play', 'hit_by_pitch'
       )) / count(*) AS other_rate
FROM (SELECT DISTINCT * FROM {{pitches_with_outcome}})
WHERE balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2
GROUP BY pitch_type, balls, strikes
