-- Per category the ten games with most current players per 100,000 lifetime visits.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
                          FROM game_snapshots) WHERE rn = 1 AND visits > 0),
r AS (SELECT category, place_id, player_count AS players, visits,
             CAST(printf('%.2f', player_count / visits * 100000) AS DOUBLE) + 0.0 AS player_visit_ratio FROM l),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY player_visit_ratio DESC, place_id) AS INTEGER) AS rank FROM r)
SELECT category, rank, place_id, players, visits, player_visit_ratio FROM k WHERE rank <= 10
