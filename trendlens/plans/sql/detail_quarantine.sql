-- Detail batches without a usable response, with the reason.
WITH d AS (SELECT DISTINCT *, status = 200 AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS good FROM detail_responses)
SELECT run_id, batch,
       CASE WHEN NOT bool_or(status = 200) THEN 'http_' || CAST(max(status) AS VARCHAR) ELSE 'bad_body' END AS reason
FROM d GROUP BY run_id, batch HAVING NOT bool_or(good)
