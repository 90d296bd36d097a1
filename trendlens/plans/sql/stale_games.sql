-- Series not sampled for more than 72 hours before the newest stored sample.
WITH p AS (SELECT max(ts) AS as_of FROM game_snapshots),
d AS (SELECT s.* FROM game_snapshots s, p WHERE s.ts <= p.as_of),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn FROM d) WHERE rn = 1)
SELECT category, place_id, ts AS last_ts, player_count AS last_players,
       (epoch_us(p.as_of) - epoch_us(ts)) / 3600000000.0::DOUBLE AS hours_since
FROM l, p WHERE ts < p.as_of - INTERVAL 72 HOUR
