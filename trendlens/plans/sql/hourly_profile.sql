-- Per category and UTC hour of day: samples, mean and peak count.
WITH d AS (SELECT DISTINCT *, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour FROM game_snapshots)
SELECT category, hour, count(*) AS samples, avg(player_count) AS avg_players, max(player_count) AS max_players
FROM d GROUP BY category, hour
