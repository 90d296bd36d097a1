-- Places stored with more than one universe id.
SELECT place_id, CAST(count(DISTINCT universe_id) AS INTEGER) AS n_universes, list_sort(list(DISTINCT universe_id)) AS universe_ids
FROM game_snapshots WHERE universe_id IS NOT NULL GROUP BY place_id HAVING count(DISTINCT universe_id) >= 2
