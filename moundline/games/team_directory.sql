WITH games AS {{current_games}},
appearances AS (
    SELECT home_team_id AS team_id, home_team_name AS name, true AS at_home, game_time, game_pk
    FROM games
    UNION ALL
    SELECT away_team_id, away_team_name, false, game_time, game_pk
    FROM games
)
SELECT team_id,
       first(name ORDER BY game_time DESC, game_pk DESC, at_home DESC)
           FILTER (name IS NOT NULL) AS team_name,
       count(DISTINCT name) AS name_count,
       count(*) FILTER (at_home) AS home_games,
       count(*) FILTER (NOT at_home) AS away_games,
       min(game_time) AS first_game_time,
       max(game_time) AS last_game_time
FROM appearances
WHERE team_id IS NOT NULL
GROUP BY team_id
