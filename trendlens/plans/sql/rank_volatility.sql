-- Mean absolute change of rank between consecutive runs of a category, over the games in both.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
runs AS (SELECT category, run_id, row_number() OVER (PARTITION BY category ORDER BY min(ts), run_id) AS n FROM d GROUP BY category, run_id),
r AS (SELECT category, place_id, run_id, n, row_number() OVER (PARTITION BY category, run_id ORDER BY player_count DESC, place_id) AS rank
      FROM d JOIN runs USING (category, run_id))
SELECT a.category, count(DISTINCT a.run_id) AS runs, count(b.rank) AS moves, avg(abs(a.rank - b.rank)) AS mean_abs_change
FROM r a LEFT JOIN r b ON b.category = a.category AND b.place_id = a.place_id AND b.n = a.n - 1 GROUP BY a.category
