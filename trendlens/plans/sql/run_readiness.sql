-- Which payload kinds of each run have landed.
WITH u AS (SELECT run_id, place_id,
                  bool_or(status = 200 AND coalesce(json_type(body, '$.universeId') IN ('UBIGINT', 'BIGINT')
                          AND TRY_CAST(json_extract(body, '$.universeId') AS BIGINT) > 0, false)) AS usable
           FROM universe_responses GROUP BY ALL),
ua AS (SELECT run_id, count(*) AS lookups, count(*) FILTER (WHERE usable) AS usable_lookups FROM u GROUP BY run_id),
b AS (SELECT run_id, batch, bool_or(status = 200) AS ok FROM detail_responses GROUP BY ALL),
ba AS (SELECT run_id, count(*) AS detail_batches, count(*) FILTER (WHERE ok) AS ok_batches FROM b GROUP BY run_id),
runs AS (SELECT run_id FROM listing_docs UNION SELECT run_id FROM universe_responses UNION SELECT run_id FROM detail_responses)
SELECT runs.run_id, runs.run_id IN (SELECT run_id FROM listing_docs) AS has_listing,
       coalesce(ua.lookups, 0) AS lookups, coalesce(ua.usable_lookups, 0) AS usable_lookups,
       coalesce(ba.detail_batches, 0) AS detail_batches, coalesce(ba.ok_batches, 0) AS ok_batches
FROM runs LEFT JOIN ua USING (run_id) LEFT JOIN ba USING (run_id)
