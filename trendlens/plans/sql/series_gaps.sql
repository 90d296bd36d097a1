-- Consecutive distinct sample times of a series more than 24 hours apart.
WITH t AS (SELECT DISTINCT category, place_id, ts FROM game_snapshots),
l AS (SELECT *, lag(ts) OVER (PARTITION BY category, place_id ORDER BY ts) AS prev FROM t)
SELECT category, place_id, prev AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev)) / 3600000000.0::DOUBLE AS hours
FROM l WHERE prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) / 3600000000.0::DOUBLE > 24
