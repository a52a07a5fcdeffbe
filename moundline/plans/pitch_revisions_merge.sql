WITH newest AS (
    SELECT *
    FROM pitch_revisions
    QUALIFY row_number() OVER (PARTITION BY pitch_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT DISTINCT * EXCLUDE (loaded_at), NULL::BIGINT AS revision_id
FROM pitches ANTI JOIN newest USING (pitch_id)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, withdrawn) FROM newest WHERE NOT withdrawn
