-- Daily history of each game, places that share a universe over any number of steps being one game.
WITH RECURSIVE h AS (SELECT DISTINCT place_id, universe_id FROM game_snapshots WHERE universe_id > 0),
e AS (SELECT DISTINCT a.place_id AS a, b.place_id AS b FROM h a JOIN h b USING (universe_id)),
c AS (SELECT DISTINCT place_id AS p, place_id AS q FROM game_snapshots UNION SELECT c.p, e.b FROM c JOIN e ON e.a = c.q),
g AS (SELECT p AS place_id, min(q) AS game_id FROM c GROUP BY p)
SELECT game_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT place_id) AS places, list_sort(list(DISTINCT category)) AS categories,
       max(player_count) AS peak_players, arg_min(ts, (-player_count, ts)) AS peak_ts
FROM game_snapshots JOIN g USING (place_id) GROUP BY ALL
