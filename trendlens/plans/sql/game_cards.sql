-- One dashboard card per series: newest figures, growth, peak, drawdown, history and page.
WITH r AS (
  SELECT category, place_id, ts, run_id, player_count AS v,
         row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS age
  FROM (SELECT DISTINCT * FROM game_snapshots)),
t AS (
  SELECT *, count(*) OVER (PARTITION BY category, place_id) AS n,
         lag(v, 1) OVER w AS v1, lag(v, 2) OVER w AS v2, lag(v, 7) OVER w AS v7,
         first_value(v) OVER w AS vfirst
  FROM r WHERE age <= 60
  WINDOW w AS (PARTITION BY category, place_id ORDER BY ts, run_id)),
raw AS (
  SELECT *,
         CASE WHEN v1 > 0 THEN (v - v1) * 100 / v1 END AS g1_raw,
         CASE WHEN v2 > 0 THEN (v1 - v2) * 100 / v2 END AS g2_raw,
         CASE WHEN n >= 8 THEN (CASE WHEN v7 > 0 THEN (v - v7) * 100 / v7 END)
              WHEN n >= 2 THEN (CASE WHEN vfirst > 0 THEN (v - vfirst) * 100 / vfirst END) END AS g7_raw
  FROM t),
rounded AS (
  SELECT *,
         CAST(printf('%.2f', g1_raw) AS DOUBLE) + 0.0 AS g1,
         CAST(printf('%.2f', g2_raw) AS DOUBLE) + 0.0 AS g2,
         CAST(printf('%.2f', g7_raw) AS DOUBLE) + 0.0 AS g7
  FROM raw),
steps AS (
  SELECT category, place_id,
         list_filter(list(g1 ORDER BY age DESC), lambda x: x IS NOT NULL) AS gs
  FROM rounded WHERE age <= 6 AND age < n
  GROUP BY category, place_id),
newest AS (SELECT * FROM rounded WHERE age = 1),
metrics AS (
SELECT n.category, n.place_id, CAST(n.n AS INTEGER) AS n, n.v AS players,
       CASE WHEN n.n >= 2 THEN n.g1 END AS growth_24h,
       CASE WHEN n.n >= 2 THEN n.g7 END AS growth_7d,
       CASE WHEN n.n >= 3 AND n.g1 IS NOT NULL AND n.g2 IS NOT NULL
            THEN CAST(printf('%.2f', n.g1 - n.g2) AS DOUBLE) + 0.0 END AS acceleration,
       CASE WHEN n.n >= 3 AND len(s.gs) > 0
            THEN CAST(printf('%.2f', list_reduce(s.gs, lambda a, b: a + b) / len(s.gs)) AS DOUBLE) + 0.0 END AS avg_growth_7d
FROM newest n LEFT JOIN steps s USING (category, place_id)),
pk AS (SELECT category, place_id, max(v) AS peak_players FROM t GROUP BY ALL),
pts AS (SELECT t.category, t.place_id, min(t.ts) AS peak_ts FROM t JOIN pk USING (category, place_id)
        WHERE t.v = pk.peak_players GROUP BY ALL),
hist AS (SELECT category, place_id, list({'ts': ts, 'players': v} ORDER BY ts, run_id) AS history FROM t GROUP BY ALL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
                          FROM game_snapshots) WHERE rn = 1)
SELECT m.category, m.place_id, l.universe_id, l.name, m.players, nullif(l.visits, 0) AS visits, l.favorites,
       m.growth_24h, m.growth_7d, m.acceleration, m.avg_growth_7d, pk.peak_players, pts.peak_ts,
       CASE WHEN pk.peak_players > 0
            THEN CAST(printf('%.2f', (m.players - pk.peak_players) * 100 / pk.peak_players) AS DOUBLE) + 0.0 END AS pct_from_peak,
       m.n AS days_tracked,
       CASE WHEN l.visits > 0 THEN CAST(printf('%.2f', m.players / l.visits * 100000) AS DOUBLE) + 0.0 END AS player_visit_ratio,
       h.history, 'https://www.roblox.com/games/' || CAST(m.place_id AS VARCHAR) AS url
FROM metrics m JOIN pk USING (category, place_id) JOIN pts USING (category, place_id)
JOIN hist h USING (category, place_id) JOIN latest l USING (category, place_id)
