-- Games, players and biggest gainer of each category per ISO week.
WITH d AS (SELECT DISTINCT *, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week FROM game_snapshots),
g AS (SELECT category, week, place_id, min(ts) AS a, max(ts) AS b, arg_min(player_count, (ts, -run_id)) AS first,
             arg_max(player_count, (ts, run_id)) AS last, arg_max(name, (ts, run_id)) AS name FROM d GROUP BY ALL),
m AS (SELECT *, round((last - first) * 100.0::DOUBLE / first, 1) AS growth FROM g WHERE a < b AND first > 500),
best AS (SELECT * FROM m WHERE growth > 0 QUALIFY row_number() OVER (PARTITION BY category, week ORDER BY growth DESC, place_id) = 1),
t AS (SELECT category, week, count(DISTINCT place_id) AS games, avg(player_count) AS avg_players, max(player_count) AS peak_players FROM d GROUP BY ALL)
SELECT t.*, best.place_id AS gainer_place_id, best.name AS gainer_name, best.growth AS gainer_growth FROM t LEFT JOIN best USING (category, week)
