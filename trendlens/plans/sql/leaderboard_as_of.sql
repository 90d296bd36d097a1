-- The leaderboard as it stood at the midpoint of the stored period.
WITH b AS (SELECT (min(epoch_us(ts)) + max(epoch_us(ts))) // 2 AS as_of_us FROM game_snapshots),
latest AS (SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
                          FROM game_snapshots s, b WHERE epoch_us(s.ts) <= b.as_of_us) WHERE rn = 1)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY player_count DESC, place_id) AS INTEGER) AS rank,
       place_id, name, player_count AS players, ts
FROM latest
