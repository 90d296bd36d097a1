-- Per configured category: newest stored sample time, stored runs, minutes behind the newest
-- sample of the whole store, and whether that exceeds a day (or the category has no rows).
WITH per AS (SELECT category, max(ts) AS newest_ts, count(DISTINCT run_id) AS runs
             FROM game_snapshots GROUP BY category),
e AS (SELECT max(ts) AS as_of FROM game_snapshots)
SELECT r.category, r.label, p.newest_ts, coalesce(p.runs, 0) AS runs,
       (epoch_us(e.as_of) - epoch_us(p.newest_ts)) / 60000000.0::DOUBLE AS minutes_behind,
       coalesce((epoch_us(e.as_of) - epoch_us(p.newest_ts)) / 60000000.0::DOUBLE > 1440, true) AS late
FROM category_rules r LEFT JOIN per p USING (category), e
