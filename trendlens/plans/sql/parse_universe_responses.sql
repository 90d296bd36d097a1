-- Universe of each requested place: the usable response with the latest request time.
WITH d AS (SELECT DISTINCT *, CASE WHEN status = 200 AND json_type(body, '$.universeId') IN ('UBIGINT', 'BIGINT')
                                    AND TRY_CAST(json_extract(body, '$.universeId') AS BIGINT) > 0
                                   THEN TRY_CAST(json_extract(body, '$.universeId') AS BIGINT) END AS uid
           FROM universe_responses)
SELECT run_id, place_id, arg_max(uid, requested_at) FILTER (WHERE uid IS NOT NULL) AS universe_id,
       arg_max(uid, requested_at) FILTER (WHERE uid IS NOT NULL) IS NOT NULL AS resolved
FROM d GROUP BY run_id, place_id
