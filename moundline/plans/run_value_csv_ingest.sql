WITH lines AS (
    SELECT *,
           coalesce(len(fields) = 4 AND list_count(fields[2:]) = list_count(
               [ints[2], ints[3], doubles[4]]), false) AS well_formed
    FROM {{line_fields}}
    WHERE delivery = 'run_values' AND line_no <> 1 AND line_text <> ''
), typed AS (
    SELECT line_id, file_name, line_no, well_formed,
           CASE WHEN well_formed THEN fields[1] END AS event,
           CASE WHEN well_formed THEN ints[2] END AS balls,
           CASE WHEN well_formed THEN ints[3] END AS strikes,
           CASE WHEN well_formed THEN doubles[4] END AS delta_run_exp
    FROM lines
)
SELECT line_id, file_name, event, balls, strikes, delta_run_exp,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN (event IS NOT NULL AND balls BETWEEN 0 AND 3 AND strikes BETWEEN 0 AND 2)
                IS NOT TRUE THEN 'bad_key'
            WHEN count(DISTINCT [delta_run_exp]) OVER same_key > 1 THEN 'conflict'
            WHEN line_no > min(line_no) OVER same_key THEN 'repeat'
            ELSE 'ok' END AS status
FROM typed
WINDOW same_key AS (PARTITION BY file_name, event, balls, strikes)
