-- Every line of both kinds of delivery with its fields, or null if its quoting is broken.
-- The other lists hold each field as a value of that type, or null where it does not fit.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields,
       [try_cast(regexp_extract(f, '^[+-]?\d+$') AS INT) FOR f IN fields] AS ints,
       [try_cast(regexp_extract(f, '^[+-]?\d+$') AS BIGINT) FOR f IN fields] AS bigints,
       [try_cast(regexp_extract(f, '^\d{4}-\d\d-\d\d$') AS DATE) FOR f IN fields] AS dates,
       [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
        FOR f IN fields] AS doubles
FROM (SELECT 'pitches' AS delivery, * FROM pitch_lines
      UNION ALL
      SELECT 'run_values' AS delivery, * FROM run_value_lines)
