-- Rising steps in a row ending at the newest sample of each series.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
l AS (SELECT *, row_number() OVER w AS i,
             CASE WHEN lag(player_count) OVER w IS NULL OR player_count <= lag(player_count) OVER w THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY category, place_id ORDER BY ts, run_id)),
s AS (SELECT category, place_id, max(i) AS n, max(i) FILTER (WHERE brk = 1) AS last_brk FROM l GROUP BY ALL)
SELECT s.category, s.place_id, CAST(s.n - s.last_brk AS INTEGER) AS streak, b.ts AS since_ts, e.player_count AS players
FROM s JOIN l b ON b.category = s.category AND b.place_id = s.place_id AND b.i = s.last_brk
       JOIN l e ON e.category = s.category AND e.place_id = s.place_id AND e.i = s.n
