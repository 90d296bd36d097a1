-- Per run: looked-up places, usable, empty answers, failures and retries.
WITH d AS (SELECT DISTINCT *, status = 200 AND coalesce(TRY_CAST(json_extract(body, '$.universeId') AS BIGINT) > 0
                                 AND json_type(body, '$.universeId') IN ('UBIGINT', 'BIGINT'), false) AS usable
           FROM universe_responses),
p AS (SELECT run_id, place_id, bool_or(usable) AS u, bool_or(status = 200) AS ok, count(DISTINCT requested_at) AS attempts
      FROM d GROUP BY ALL)
SELECT run_id, count(*) AS places, count(*) FILTER (WHERE u) AS usable, count(*) FILTER (WHERE ok AND NOT u) AS empty_ok,
       count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE attempts >= 2) AS retried
FROM p GROUP BY run_id
