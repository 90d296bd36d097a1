-- Mean player count of a game in the week before and after each of its updates.
WITH r AS (SELECT unnest(CAST(CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS JSON[])) AS r
           FROM detail_responses WHERE status = 200),
t AS (SELECT CASE WHEN json_type(r, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(r ->> '$.id' AS BIGINT) END AS universe_id, r ->> '$.updated' AS t FROM r),
u AS (SELECT DISTINCT universe_id, TRY_CAST(regexp_replace(t, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS updated_at
      FROM t WHERE regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')),
s AS (SELECT universe_id, ts, max(player_count) AS n FROM game_snapshots GROUP BY ALL),
e AS (SELECT u.universe_id, updated_at, count(*) FILTER (ts < updated_at) AS before_samples, count(*) FILTER (ts >= updated_at) AS after_samples,
             avg(n) FILTER (ts < updated_at) AS before_players, avg(n) FILTER (ts >= updated_at) AS after_players
      FROM u JOIN s ON s.universe_id = u.universe_id AND ts >= updated_at - INTERVAL 168 HOUR AND ts < updated_at + INTERVAL 168 HOUR GROUP BY ALL)
SELECT *, (after_players - before_players) * 100 / nullif(before_players, 0) AS change_pct FROM e WHERE before_samples > 0 AND after_samples > 0
