-- Newest stored row of every (category, place_id): greatest ts, then greatest run_id.
SELECT category, place_id, universe_id, name, player_count, visits, favorites, up_votes, down_votes, ts, run_id
FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM game_snapshots))
WHERE rn = 1
