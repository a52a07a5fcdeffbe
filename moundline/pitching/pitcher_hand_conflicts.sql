SELECT pitcher_id,
       count(*) FILTER (upper(trim(pitcher_hand, ' ')) = 'L') AS left_count,
       count(*) FILTER (upper(trim(pitcher_hand, ' ')) = 'R') AS right_count,
       count(*) - left_count - right_count AS unknown_count,
       CASE WHEN left_count > right_count THEN 'L'
            WHEN left_count < right_count THEN 'R' END AS likely_hand,
       CASE likely_hand
           WHEN 'L' THEN count(*) FILTER (pitcher_hand IS DISTINCT FROM 'L')
           WHEN 'R' THEN count(*) FILTER (pitcher_hand = 'L') END AS wrongly_mirrored
FROM (SELECT DISTINCT * FROM pitches WHERE pitcher_id IS NOT NULL)
GROUP BY pitcher_id
HAVING bool_or(pitcher_hand IS DISTINCT FROM 'L') AND bool_or(pitcher_hand IS DISTINCT FROM 'R')
