-- Peak of the newest 60 samples, its earliest time, and the current drawdown from it.
WITH r AS (
  SELECT category, place_id, ts, run_id, player_count AS v,
         row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS age
  FROM (SELECT DISTINCT * FROM game_snapshots)),
t AS (SELECT * FROM r WHERE age <= 60),
pk AS (
  SELECT category, place_id, max(v) AS peak_players, count(*) AS n,
         max(v) FILTER (WHERE age = 1) AS cur
  FROM t GROUP BY category, place_id),
pts AS (
  SELECT t.category, t.place_id, min(t.ts) AS peak_ts
  FROM t JOIN pk ON t.category = pk.category AND t.place_id = pk.place_id AND t.v = pk.peak_players
  GROUP BY t.category, t.place_id)
SELECT pk.category, pk.place_id, pk.peak_players, pts.peak_ts,
       CASE WHEN pk.peak_players > 0
            THEN CAST(printf('%.2f', (pk.cur - pk.peak_players) * 100 / pk.peak_players) AS DOUBLE) + 0.0 END AS pct_from_peak,
       CAST(pk.n AS INTEGER) AS days_tracked
FROM pk JOIN pts USING (category, place_id)
