WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 1] FOR i IN range(1, greatest(len(words), 2))]) AS run
    FROM words
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles AS a JOIN shingles AS b USING (run)
          GROUP BY 1, 2)
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
