WITH marked AS (
    SELECT *,
           lag(game_time) OVER w IS DISTINCT FROM game_time
               OR lag(away_team_id) OVER w IS DISTINCT FROM away_team_id
               OR lag(home_team_id) OVER w IS DISTINCT FROM home_team_id AS starts
    FROM {{parse_game_messages}}
    WHERE status = 'ok'
    WINDOW w AS (PARTITION BY game_pk ORDER BY msg_timestamp, msg_partition, msg_offset)
), numbered AS (
    SELECT *,
           sum(starts::INT) OVER (
               PARTITION BY game_pk ORDER BY msg_timestamp, msg_partition, msg_offset)::INT AS version
    FROM marked
)
SELECT game_pk, version, game_time, away_team_id, home_team_id,
       min(msg_timestamp) AS valid_from,
       lead(min(msg_timestamp)) OVER (PARTITION BY game_pk ORDER BY version) AS valid_to,
       count(*) AS message_count
FROM numbered
GROUP BY game_pk, version, game_time, away_team_id, home_team_id
