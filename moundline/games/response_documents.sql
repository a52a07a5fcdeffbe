-- Every response with its body as JSON, null unless it succeeded and holds a well-formed object.
-- execution_date is filled where the request is one that a weekly run makes.
SELECT response_id, sport_id, http_status,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       CASE WHEN sport_id = 1 AND end_date = start_date + 6 THEN start_date + 7 END AS execution_date,
       try(CASE WHEN http_status = 200 AND json_type(body) = 'OBJECT' THEN body::JSON END) AS document
FROM schedule_responses
