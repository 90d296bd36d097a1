-- Games of each category ranked by their newest player count, then place_id.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
                 FROM game_snapshots) WHERE rn = 1)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY player_count DESC, place_id) AS INTEGER) AS rank,
       place_id, name, player_count AS players, ts
FROM latest
