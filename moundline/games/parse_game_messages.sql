WITH fields AS (
    SELECT msg_partition, msg_offset, msg_timestamp,
           try_cast(regexp_extract(game -> '$.gamePk', '^-?\d+$') AS BIGINT) AS game_pk,
           try_strptime(
               regexp_extract(game ->> '$.gameDate', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
               '%Y-%m-%dT%H:%M:%SZ') AS game_time,
           try_cast(regexp_extract(game -> '$.teams.away.team.id', '^-?\d+$') AS INT) AS away_team_id,
           game ->> '$.teams.away.team.name' AS away_team_name,
           try_cast(regexp_extract(game -> '$.teams.home.team.id', '^-?\d+$') AS INT) AS home_team_id,
           game ->> '$.teams.home.team.name' AS home_team_name,
           game
    FROM {{message_documents}}
    WHERE topic = 'weekly_game_data'
)
SELECT * EXCLUDE (game),
       CASE WHEN game IS NULL THEN 'corrupt'
            WHEN game_pk IS NULL THEN 'no_key'
            WHEN game_time IS NULL THEN 'no_time'
            ELSE 'ok' END AS status
FROM fields
