WITH finals AS (
    SELECT year(game_time)::INT AS year, away_team_id, home_team_id,
           try_cast(regexp_extract(game -> '$.teams.away.score', '^-?\d+$') AS INT) AS away_score,
           try_cast(regexp_extract(game -> '$.teams.home.score', '^-?\d+$') AS INT) AS home_score
    FROM {{current_games}}
    JOIN {{message_documents}} USING (msg_partition, msg_offset)
    WHERE topic = 'weekly_game_data' AND (game ->> '$.status.detailedState') = 'Final'
), sides(year, team_id, scored, allowed) AS (
    SELECT year, away_team_id, away_score, home_score FROM finals
    UNION ALL
    SELECT year, home_team_id, home_score, away_score FROM finals
)
SELECT year, team_id, count(*) AS game_count,
       count(*) FILTER (scored > allowed) AS wins,
       count(*) FILTER (scored < allowed) AS losses,
       sum(scored)::BIGINT AS runs_scored,
       sum(allowed)::BIGINT AS runs_allowed,
       runs_scored ** 2 / nullif(runs_scored ** 2 + runs_allowed ** 2, 0) AS expected_win_share
FROM sides
WHERE COLUMNS(*) IS NOT NULL
GROUP BY year, team_id
