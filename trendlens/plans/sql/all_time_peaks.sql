-- Whole-history figures per series: samples, first and last time, all-time peak, newest count.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
agg AS (
  SELECT category, place_id, count(DISTINCT ts) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
         max(player_count) AS peak_players
  FROM d GROUP BY category, place_id),
pts AS (
  SELECT d.category, d.place_id, min(d.ts) AS peak_ts
  FROM d JOIN agg ON d.category = agg.category AND d.place_id = agg.place_id AND d.player_count = agg.peak_players
  GROUP BY d.category, d.place_id),
last AS (
  SELECT category, place_id, player_count AS last_players
  FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn FROM d)
  WHERE rn = 1)
SELECT agg.category, agg.place_id, agg.samples, agg.first_ts, agg.last_ts, agg.peak_players, pts.peak_ts,
       last.last_players
FROM agg JOIN pts USING (category, place_id) JOIN last USING (category, place_id)
