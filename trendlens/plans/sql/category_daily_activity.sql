-- Per category and UTC day: games, runs, samples, peak and mean count.
WITH d AS (SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM game_snapshots)
SELECT category, day, count(DISTINCT place_id) AS games, count(DISTINCT run_id) AS runs, count(*) AS samples,
       max(player_count) AS max_players, avg(player_count) AS avg_players
FROM d GROUP BY category, day
