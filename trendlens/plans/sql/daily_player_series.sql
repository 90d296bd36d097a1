-- One row per series and UTC day: samples, low, high and closing count.
WITH d AS (SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM game_snapshots),
c AS (SELECT *, row_number() OVER (PARTITION BY category, place_id, day ORDER BY ts DESC, run_id DESC) AS rn FROM d)
SELECT category, place_id, day, count(*) AS samples, min(player_count) AS min_players, max(player_count) AS max_players,
       max(player_count) FILTER (WHERE rn = 1) AS close_players
FROM c GROUP BY category, place_id, day
