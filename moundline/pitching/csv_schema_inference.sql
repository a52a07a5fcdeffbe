WITH lines AS (SELECT * FROM {{line_fields}} WHERE delivery = 'pitches' AND line_text <> ''),
headings AS (
    SELECT file_name, line_text, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS column_pos, unnest(fields) AS column_name
    FROM lines
    WHERE line_no = 1
)
SELECT h.file_name, column_pos, coalesce(column_name, '') AS column_name,
       count(d.fields[column_pos]) AS value_count,
       count(d.line_id) - value_count AS null_count,
       CASE value_count
           WHEN 0 THEN 'string'
           WHEN count(d.ints[column_pos]) THEN 'int'
           WHEN count(d.bigints[column_pos]) THEN 'bigint'
           WHEN count(d.doubles[column_pos]) THEN 'double'
           WHEN count(d.dates[column_pos]) THEN 'date'
           ELSE 'string' END AS inferred_type
FROM headings AS h
LEFT JOIN lines AS d
    ON d.file_name = h.file_name AND d.line_text <> h.line_text AND len(d.fields) = h.width
GROUP BY 1, 2, 3
