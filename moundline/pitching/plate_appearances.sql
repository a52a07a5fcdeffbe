SELECT game_pk, at_bat,
       last(pitcher_id ORDER BY pitch_number, pitch_id) AS pitcher_id,
       last(batter_id ORDER BY pitch_number, pitch_id) AS batter_id,
       last(event_type ORDER BY pitch_number, pitch_id) AS event_type,
       count(*) AS pitch_count,
       string_agg(coalesce(pitch_type, '?'), '-' ORDER BY pitch_number, pitch_id) AS pitch_sequence,
       sum(target) AS run_value,
       min(pitch_number) = 1 AND max(pitch_number) = count(*)
           AND count(DISTINCT pitch_number) = count(*)
           AND last(event_type ORDER BY pitch_number, pitch_id) IS NOT NULL AS is_complete
FROM {{placed_pitches}}
GROUP BY game_pk, at_bat
