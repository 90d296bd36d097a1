-- Earliest breakout above 10,000 with a sample under 5,000 in the three days before it.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
pairs AS (
  SELECT b.category, b.place_id, b.ts AS b_ts, b.run_id AS b_run, b.name, b.player_count AS b_players,
         a.ts AS a_ts, a.run_id AS a_run, a.player_count AS a_players
  FROM d b JOIN d a ON a.category = b.category AND a.place_id = b.place_id
   AND a.ts < b.ts AND a.ts >= b.ts - INTERVAL 3 DAY AND a.player_count < 5000
  WHERE b.player_count > 10000),
best_low AS (
  SELECT *, row_number() OVER (PARTITION BY category, place_id, b_ts, b_run ORDER BY a_ts DESC, a_run DESC) AS k FROM pairs),
first_b AS (
  SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY b_ts, b_run) AS j FROM best_low WHERE k = 1)
SELECT category, place_id, name, a_ts AS low_ts, a_players AS low_players, b_ts AS breakout_ts, b_players AS breakout_players
FROM first_b WHERE j = 1
