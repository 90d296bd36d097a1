-- (category, place_id, ts) recorded in more than one row.
SELECT category, place_id, ts, count(*) AS rows,
       count(DISTINCT (category, place_id, universe_id, name, player_count, visits, favorites, up_votes, down_votes, ts, run_id)) AS distinct_rows
FROM game_snapshots GROUP BY category, place_id, ts HAVING count(*) >= 2
