-- The newest 60 samples of each series and those of the report week, and of older days the sample with the most players.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS age,
         CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM (SELECT DISTINCT * FROM game_snapshots)),
r AS (
  SELECT *, age <= 60 OR ts >= (SELECT date_trunc('day', max(ts) AT TIME ZONE 'UTC' - INTERVAL 168 HOUR) AT TIME ZONE 'UTC' FROM game_snapshots) AS recent
  FROM s)
SELECT category, place_id, universe_id, name, player_count, visits, favorites, up_votes, down_votes, ts, run_id
FROM r
QUALIFY recent OR row_number() OVER (PARTITION BY category, place_id, day, recent ORDER BY player_count DESC, ts, run_id) = 1
