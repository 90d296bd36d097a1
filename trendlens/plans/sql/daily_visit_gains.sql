-- Visits gained per place and UTC day since the latest earlier day with known visits.
WITH d AS (SELECT place_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, max(visits) AS visits FROM game_snapshots WHERE visits > 0 GROUP BY ALL),
p AS (SELECT *, lag(day) OVER w AS prev_day, visits - lag(visits) OVER w AS gained FROM d WINDOW w AS (PARTITION BY place_id ORDER BY day))
SELECT *, gained / (day - prev_day) AS gained_per_day FROM p
