-- Games entering and leaving each category's tracked set from one run to the next.
WITH g AS (SELECT DISTINCT category, run_id, place_id FROM game_snapshots),
runs AS (SELECT category, run_id, min(ts) AS ts,
                lag(run_id) OVER (PARTITION BY category ORDER BY min(ts), run_id) AS prev_run
         FROM game_snapshots GROUP BY category, run_id),
cur AS (SELECT runs.category, runs.run_id, runs.ts, runs.prev_run, count(*) AS games,
               count(*) FILTER (WHERE p.place_id IS NULL) AS entered
        FROM runs JOIN g ON g.category = runs.category AND g.run_id = runs.run_id
        LEFT JOIN g p ON p.category = runs.category AND p.run_id = runs.prev_run AND p.place_id = g.place_id
        GROUP BY ALL),
lft AS (SELECT runs.category, runs.run_id, count(*) AS n
        FROM runs JOIN g p ON p.category = runs.category AND p.run_id = runs.prev_run
        WHERE NOT EXISTS (SELECT 1 FROM g c WHERE c.category = runs.category AND c.run_id = runs.run_id AND c.place_id = p.place_id)
        GROUP BY ALL)
SELECT cur.category, cur.run_id, cur.ts, cur.games, cur.entered, coalesce(lft.n, 0) AS "left"
FROM cur LEFT JOIN lft USING (category, run_id)
