-- Samples at least 50 percent above the previous sample of their series (previous count above 500).
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
l AS (SELECT *, lag(ts) OVER w AS prev_ts, lag(player_count) OVER w AS prev_players
      FROM d WINDOW w AS (PARTITION BY category, place_id ORDER BY ts, run_id)),
g AS (SELECT *, CAST(printf('%.2f', (player_count - prev_players) * 100 / prev_players) AS DOUBLE) + 0.0 AS growth
      FROM l WHERE prev_players > 500)
SELECT category, place_id, ts, player_count AS players, prev_ts, prev_players, growth FROM g WHERE growth >= 50.0
