-- Gaps of more than 168 hours between consecutive distinct samples of a series, with the
-- counts at both ends and the number of samples before and after the gap.
WITH t AS (SELECT DISTINCT category, place_id, ts, run_id, player_count FROM game_snapshots),
l AS (SELECT *,
             lag(ts) OVER w AS prev_ts, lag(player_count) OVER w AS prev_players,
             row_number() OVER w AS k, count(*) OVER (PARTITION BY category, place_id) AS n
      FROM t WINDOW w AS (PARTITION BY category, place_id ORDER BY ts, run_id))
SELECT category, place_id, prev_ts AS left_ts, ts AS back_ts,
       (epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0::DOUBLE AS gap_hours,
       prev_players AS players_before, player_count AS players_after,
       k - 1 AS samples_before, n - k + 1 AS samples_after
FROM l
WHERE prev_ts IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0::DOUBLE > 168
