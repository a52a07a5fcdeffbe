WITH RECURSIVE fields AS (
    SELECT msg_partition, msg_offset, msg_timestamp, NULL::VARCHAR AS path, game AS content
    FROM {{message_documents}}
    WHERE topic = 'weekly_game_data' AND game IS NOT NULL
    UNION ALL
    SELECT msg_partition, msg_offset, msg_timestamp,
           concat_ws('.', parent.path, member.key), member.value
    FROM fields AS parent, json_each(parent.content) AS member
    WHERE json_type(parent.content) = 'OBJECT'
)
SELECT path,
       CASE coalesce(json_type(content), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT (msg_partition, msg_offset)) AS message_count,
       min(msg_timestamp) AS first_seen,
       max(msg_timestamp) AS last_seen,
       regexp_full_match(path, 'gamePk|gameDate|teams(\.(away|home)(\.team(\.(id|name))?)?)?') AS declared
FROM fields
WHERE path IS NOT NULL
GROUP BY 1, 2
