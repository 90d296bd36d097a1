-- Games tracked in at least two categories.
SELECT place_id, CAST(count(DISTINCT category) AS INTEGER) AS n_categories, list_sort(list(DISTINCT category)) AS categories
FROM game_snapshots GROUP BY place_id HAVING count(DISTINCT category) >= 2
