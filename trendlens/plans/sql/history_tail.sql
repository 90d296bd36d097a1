-- Newest 60 distinct samples of every series, numbered from the oldest kept.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS age
  FROM (SELECT DISTINCT * FROM game_snapshots))
SELECT category, place_id,
       CAST(row_number() OVER (PARTITION BY category, place_id ORDER BY ts, run_id) AS INTEGER) AS pos,
       ts, player_count AS players
FROM r WHERE age <= 60
