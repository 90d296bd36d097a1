-- First and last sample of every series in the daily period ending at the newest stored sample.
WITH p AS (SELECT max(ts) AS as_of FROM game_snapshots),
c AS (SELECT as_of, timezone('UTC', date_trunc('day', timezone('UTC', as_of - INTERVAL 24 HOUR))) AS cutoff FROM p),
d AS (SELECT DISTINCT s.* FROM game_snapshots s, c WHERE s.ts >= c.cutoff AND s.ts <= c.as_of),
b AS (SELECT category, place_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS samples
      FROM d GROUP BY category, place_id),
k AS (SELECT *, row_number() OVER (PARTITION BY category, place_id, ts ORDER BY run_id DESC) AS k FROM d)
SELECT b.category, b.place_id, b.first_ts, o.player_count AS old, b.last_ts, n.player_count AS current, b.samples
FROM b
JOIN k o ON o.category = b.category AND o.place_id = b.place_id AND o.ts = b.first_ts AND o.k = 1
JOIN k n ON n.category = b.category AND n.place_id = b.place_id AND n.ts = b.last_ts AND n.k = 1
