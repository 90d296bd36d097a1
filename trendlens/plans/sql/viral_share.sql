-- Biggest game's share of each category's total count per stored run.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY category, run_id ORDER BY player_count DESC, place_id) AS k FROM d)
SELECT category, run_id, min(ts) AS ts, count(*) AS games, sum(player_count) AS total_players,
       max(place_id) FILTER (WHERE k = 1) AS top_place_id, max(player_count) FILTER (WHERE k = 1) AS top_players,
       CASE WHEN sum(player_count) > 0 THEN max(player_count) FILTER (WHERE k = 1) / sum(player_count) END AS top_share
FROM r GROUP BY category, run_id
