-- Games whose newest name matches no keyword of their category.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
                          FROM game_snapshots) WHERE rn = 1)
SELECT l.category, l.place_id, l.name, l.ts
FROM l JOIN category_rules r USING (category)
WHERE NOT coalesce(len(list_filter(r.keywords, lambda kw: contains(lower(l.name), kw))) > 0, false)
