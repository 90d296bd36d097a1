-- The distinct rows of the store.
SELECT DISTINCT category, place_id, universe_id, name, player_count, visits, favorites, up_votes, down_votes, ts, run_id
FROM game_snapshots
