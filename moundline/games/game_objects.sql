-- Every object in a response's dates[].games[].
WITH entries AS (
    SELECT response_id, sport_id, execution_date,
           unnest(json_extract(document, '$.dates[*]')) AS entry,
           generate_subscripts(json_extract(document, '$.dates[*]'), 1) - 1 AS date_pos
    FROM {{response_documents}}
    WHERE json_type(document, '$.dates') = 'ARRAY'
), elements AS (
    SELECT *,
           unnest(json_extract(entry, '$.games[*]')) AS game,
           generate_subscripts(json_extract(entry, '$.games[*]'), 1) - 1 AS game_pos
    FROM entries
    WHERE json_type(entry, '$.games') = 'ARRAY'
)
SELECT *,
       try_cast(regexp_extract(game -> '$.gamePk', '^-?\d+$') AS BIGINT) AS game_pk,
       try_strptime(
           regexp_extract(game ->> '$.gameDate', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'),
           '%Y-%m-%dT%H:%M:%SZ') AS game_time
FROM elements
WHERE json_type(game) = 'OBJECT'
