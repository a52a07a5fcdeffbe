SELECT response_id, sport_id, date_pos::INT AS date_pos, game_pos::INT AS game_pos,
       try_cast(regexp_extract(entry ->> '$.date', '^\d{4}-\d\d-\d\d$') AS DATE) AS schedule_date,
       game_pk, game_time,
       try_cast(regexp_extract(game -> '$.teams.away.team.id', '^-?\d+$') AS INT) AS away_team_id,
       game ->> '$.teams.away.team.name' AS away_team_name,
       try_cast(regexp_extract(game -> '$.teams.home.team.id', '^-?\d+$') AS INT) AS home_team_id,
       game ->> '$.teams.home.team.name' AS home_team_name,
       game ->> '$.status.detailedState' AS game_state
FROM {{game_objects}}
