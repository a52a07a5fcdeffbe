WITH listed AS (
    SELECT game_pk, count(*) AS listings FROM {{game_objects}} WHERE sport_id = 1 GROUP BY game_pk
), sent AS (
    SELECT game_pk, count(*) AS messages FROM {{parse_game_messages}} GROUP BY game_pk
)
SELECT game_pk,
       coalesce(listings, 0) AS listed_count,
       coalesce(messages, 0) AS message_count,
       CASE WHEN messages IS NULL THEN 'never_sent'
            WHEN listings IS NULL THEN 'never_listed'
            WHEN messages < listings THEN 'fewer'
            WHEN messages > listings THEN 'more'
            ELSE 'equal' END AS verdict
FROM listed
FULL JOIN sent USING (game_pk)
WHERE game_pk IS NOT NULL
