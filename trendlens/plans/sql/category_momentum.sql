-- Per category and UTC day: steps (a distinct sample against the previous one of its series)
-- ending that day, games with such a step, rising and falling steps, mean rounded step growth.
WITH t AS (SELECT DISTINCT category, place_id, ts, run_id, player_count FROM game_snapshots),
l AS (SELECT *, lag(player_count) OVER (PARTITION BY category, place_id ORDER BY ts, run_id) AS prev
      FROM t)
SELECT category, CAST(ts AS DATE) AS day,
       count(DISTINCT place_id) AS games,
       count(*) AS steps,
       count(*) FILTER (WHERE player_count > prev) AS rising,
       count(*) FILTER (WHERE player_count < prev) AS falling,
       sum(CAST(round(CAST(printf('%.2f', (player_count - prev) * 100 / prev) AS DOUBLE) * 100) AS BIGINT))
         / (count(*) * 100.0::DOUBLE) AS mean_growth
FROM l WHERE prev IS NOT NULL
GROUP BY category, CAST(ts AS DATE)
