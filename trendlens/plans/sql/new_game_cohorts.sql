-- Games grouped by the ISO week of their first sample; how many grew since.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts, run_id) AS rn FROM d) WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn FROM d) WHERE rn = 1)
SELECT f.category, CAST(date_trunc('week', CAST(timezone('UTC', f.ts) AS DATE)) AS DATE) AS cohort_week,
       count(*) AS games, count(*) FILTER (WHERE l.player_count > f.player_count) AS grown
FROM f JOIN l USING (category, place_id) GROUP BY ALL
