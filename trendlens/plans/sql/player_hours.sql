-- Hours covered by samples and hours played in them, per place and UTC day, each step divided at midnight.
WITH s AS (SELECT place_id, epoch_us(ts) AS b, max(player_count) AS y FROM game_snapshots GROUP BY ALL),
p AS (SELECT *, lag(b) OVER w AS a, lag(y) OVER w AS x FROM s WINDOW w AS (PARTITION BY place_id ORDER BY b)),
d AS (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS n FROM p WHERE b - a <= 168 * 3600000000),
c AS (SELECT *, greatest(a, n * 86400000000) AS f, least(b, (n + 1) * 86400000000) AS t FROM d)
SELECT place_id, DATE '1970-01-01' + CAST(n AS INTEGER) AS day, sum(t - f) / 3600000000 AS hours,
       sum((t - f) / 3600000000 * ((x + (y - x) * ((f - a) / (b - a))) + (x + (y - x) * ((t - a) / (b - a)))) / 2) AS player_hours
FROM c GROUP BY place_id, n
