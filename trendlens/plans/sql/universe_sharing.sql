-- Universes that several stored places resolve to.
SELECT universe_id, CAST(count(DISTINCT place_id) AS INTEGER) AS n_places, list_sort(list(DISTINCT place_id)) AS place_ids
FROM game_snapshots WHERE universe_id IS NOT NULL GROUP BY universe_id HAVING count(DISTINCT place_id) >= 2
