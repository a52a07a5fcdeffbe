WITH words AS (
    SELECT id, is_item, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS length,
           unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM words
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT row_no, unnest([{start: i, run: words[i : i + length - 1]}
                           FOR i IN range(1, len(words) - length + 2)], max_depth := 2)
    FROM words, (SELECT DISTINCT length FROM windows)
    WHERE NOT is_item
), found AS (
    SELECT row_no, len(list_distinct(flatten(list(range(start, start + length))))) AS hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM runs JOIN windows USING (run)
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (row_no)
WHERE NOT is_item
