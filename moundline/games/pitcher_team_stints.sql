WITH appearances AS (
    SELECT pitcher_id, game_time, game_pk,
           CASE inning_half WHEN 'top' THEN home_team_id WHEN 'bottom' THEN away_team_id END
               AS team_id,
           count(DISTINCT pitch_id) AS pitches
    FROM pitches JOIN {{current_games}} USING (game_pk)
    WHERE pitcher_id IS NOT NULL AND team_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
), moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER (
        PARTITION BY pitcher_id ORDER BY game_time, game_pk, team_id) AS moved
    FROM appearances
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (
        PARTITION BY pitcher_id ORDER BY game_time, game_pk, team_id)::INT AS stint
    FROM moves
)
SELECT pitcher_id, stint, team_id,
       min(game_time) AS first_game_time, max(game_time) AS last_game_time,
       count(*) AS game_count, sum(pitches)::BIGINT AS pitch_count
FROM numbered
GROUP BY 1, 2, 3
