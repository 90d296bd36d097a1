-- Per category, run and universe stored under two or more places: places, summed players
-- and the players beyond the universe's largest single row.
WITH t AS (SELECT DISTINCT category, run_id, place_id, universe_id, player_count
           FROM game_snapshots WHERE universe_id IS NOT NULL),
g AS (SELECT category, run_id, universe_id, count(*) AS places,
             sum(player_count) AS counted_players, max(player_count) AS max_players
      FROM t GROUP BY category, run_id, universe_id)
SELECT category, run_id, universe_id, places, CAST(counted_players AS BIGINT) AS counted_players,
       CAST(counted_players - max_players AS BIGINT) AS overcount
FROM g WHERE places >= 2
