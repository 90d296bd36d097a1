-- Renames between consecutive distinct samples of a series.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
l AS (SELECT *, lag(name) OVER (PARTITION BY category, place_id ORDER BY ts, run_id) AS prev FROM d)
SELECT category, place_id, ts, prev AS old_name, name AS new_name FROM l WHERE prev IS NOT NULL AND prev <> name
