-- Landed runs that started before the newest stored sample.
WITH m AS (SELECT max(ts) AS store_max_ts FROM game_snapshots),
r AS (SELECT DISTINCT run_id, started_at FROM listing_docs)
SELECT r.run_id, r.started_at, m.store_max_ts,
       (epoch_us(m.store_max_ts) - epoch_us(r.started_at)) / 3600000000.0::DOUBLE AS hours_behind
FROM r, m WHERE r.started_at < m.store_max_ts
