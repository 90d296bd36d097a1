-- Every eligible daily mover whose rounded growth reaches 50 percent.
WITH p AS (SELECT max(ts) AS as_of FROM game_snapshots),
c AS (SELECT as_of, timezone('UTC', date_trunc('day', timezone('UTC', as_of - INTERVAL 24 HOUR))) AS cutoff FROM p),
d AS (SELECT DISTINCT s.* FROM game_snapshots s, c WHERE s.ts <= c.as_of),
b AS (
  SELECT category, place_id, min(ts) FILTER (WHERE ts >= (SELECT cutoff FROM c)) AS first_ts, max(ts) AS last_ts
  FROM d GROUP BY category, place_id
  HAVING first_ts IS NOT NULL AND max(ts) > first_ts),
j AS (
  SELECT b.category, b.place_id, n.name, o.player_count AS old, n.player_count AS current,
         round((n.player_count - o.player_count) * 100.0::DOUBLE / o.player_count, 1) AS growth, b.first_ts, b.last_ts
  FROM b
  JOIN (SELECT *, row_number() OVER (PARTITION BY category, place_id, ts ORDER BY run_id DESC) AS k FROM d) o
    ON o.category = b.category AND o.place_id = b.place_id AND o.ts = b.first_ts AND o.k = 1
  JOIN (SELECT *, row_number() OVER (PARTITION BY category, place_id, ts ORDER BY run_id DESC) AS k FROM d) n
    ON n.category = b.category AND n.place_id = b.place_id AND n.ts = b.last_ts AND n.k = 1
  WHERE o.player_count > 500)
SELECT * FROM j WHERE growth >= 50.0
