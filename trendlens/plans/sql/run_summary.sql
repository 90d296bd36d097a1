-- Per stored run: start, rows, categories, games, rows without universe or details, players.
WITH d AS (SELECT DISTINCT * FROM game_snapshots)
SELECT run_id, min(ts) AS ts, count(*) AS rows, count(DISTINCT category) AS categories, count(DISTINCT place_id) AS games,
       count(*) FILTER (WHERE universe_id IS NULL) AS unresolved, count(*) FILTER (WHERE visits IS NULL) AS no_details,
       sum(player_count) AS total_players
FROM d GROUP BY run_id
