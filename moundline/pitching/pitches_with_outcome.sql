-- Every pitch with its year, its standard outcome and, for a swing, whether it missed.
SELECT *,
       year(game_date)::INT AS year,
       CASE WHEN play_description IN ('Ball', 'Blocked Ball', 'Pitchout', 'Ball In Dirt') THEN 'ball'
            WHEN play_description = 'Called Strike' THEN 'called_strike'
            WHEN play_description IN ('Swinging Strike', 'Swinging Strike (Blocked)', 'Foul Tip',
                                      'Missed Bunt', 'Bunt Foul Tip') THEN 'swinging_strike'
            WHEN play_description IN ('Foul', 'Foul Bunt', 'Foul Pitchout') THEN 'foul'
            WHEN play_description IN ('In play, run(s)', 'In play, out(s)', 'In play, no out')
                THEN 'hit_into_play'
            WHEN play_description = 'Hit By Pitch' THEN 'hit_by_pitch'
            ELSE play_description END AS outcome,
       CASE WHEN outcome = 'swinging_strike' THEN 1
            WHEN outcome IN ('foul', 'hit_into_play') THEN 0 END AS whiff
FROM pitches
