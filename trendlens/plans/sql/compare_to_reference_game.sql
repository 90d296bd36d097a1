-- Games of the busiest category against its most sampled game at the same age in whole days.
WITH d AS (SELECT DISTINCT * FROM game_snapshots),
per_game AS (SELECT category, place_id, count(DISTINCT run_id) AS n FROM d GROUP BY ALL),
pick AS (SELECT category, place_id FROM (
           SELECT category, place_id, sum(n) OVER (PARTITION BY category) AS rows_in_cat,
                  row_number() OVER (PARTITION BY category ORDER BY n DESC, place_id) AS k FROM per_game)
         WHERE k = 1 ORDER BY rows_in_cat DESC, category LIMIT 1),
cat AS (SELECT d.* FROM d JOIN pick USING (category)),
first AS (SELECT place_id, min(ts) AS first_ts FROM cat GROUP BY place_id),
daily AS (SELECT cat.place_id, CAST((epoch_us(ts) - epoch_us(first_ts)) // 86400000000 AS INTEGER) AS age_day,
                 max(player_count) AS players
          FROM cat JOIN first USING (place_id) GROUP BY ALL),
ref AS (SELECT age_day, players AS ref_players FROM daily WHERE place_id = (SELECT place_id FROM pick))
SELECT daily.place_id, daily.age_day, daily.players, ref.ref_players,
       CASE WHEN ref.ref_players > 0 THEN daily.players / ref.ref_players END AS ratio
FROM daily JOIN ref USING (age_day) WHERE daily.place_id <> (SELECT place_id FROM pick)
