WITH sides AS (
    SELECT game_pk, game_time, unnest([
        {side: 'home', inning_half: 'top', team_id: home_team_id, opponent_id: away_team_id},
        {side: 'away', inning_half: 'bottom', team_id: away_team_id, opponent_id: home_team_id}
    ], recursive := true)
    FROM {{current_games}}
), history AS (
    SELECT pitcher_id, game_time, game_pk, team_id, opponent_id, target
    FROM (SELECT DISTINCT * FROM {{pitches_with_target}})
    JOIN sides USING (game_pk, inning_half)
    WHERE pitcher_id IS NOT NULL AND team_id IS NOT NULL AND game_time < DATE '2024-07-08'
), active AS (
    SELECT pitcher_id, last(team_id ORDER BY game_time, game_pk, team_id) AS team_id,
           max(game_time) AS last_game_time, count(*) AS recent_pitches,
           avg(target) AS recent_run_value
    FROM history
    WHERE game_time >= DATE '2024-07-08' - 28
    GROUP BY pitcher_id
), versus AS (
    SELECT pitcher_id, opponent_id, count(*) AS pitches, avg(target) AS versus_run_value
    FROM history
    GROUP BY pitcher_id, opponent_id
)
SELECT game_pk, side, pitcher_id, team_id, opponent_id, last_game_time, recent_pitches,
       recent_run_value, coalesce(pitches, 0) AS versus_pitches, versus_run_value
FROM sides
JOIN active USING (team_id)
LEFT JOIN versus USING (pitcher_id, opponent_id)
WHERE game_time::DATE BETWEEN DATE '2024-07-08' AND DATE '2024-07-14'
