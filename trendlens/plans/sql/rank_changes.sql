-- Rank of each game within its category per run, against its rank in the previous run.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
runs AS (SELECT category, run_id, lag(run_id) OVER (PARTITION BY category ORDER BY min(ts), run_id) AS prev_run
         FROM d GROUP BY category, run_id),
r AS (SELECT category, run_id, place_id,
             CAST(row_number() OVER (PARTITION BY category, run_id ORDER BY player_count DESC, place_id) AS INTEGER) AS rank
      FROM d)
SELECT r.category, r.run_id, r.place_id, r.rank, p.rank AS prev_rank, p.rank - r.rank AS delta
FROM r JOIN runs USING (category, run_id)
LEFT JOIN r p ON p.category = r.category AND p.run_id = runs.prev_run AND p.place_id = r.place_id
