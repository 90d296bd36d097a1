-- Every place with the most similarly named place that was tracked earlier, by comparing all pairs.
WITH p AS (
  SELECT place_id, min(ts) AS first_ts, list(DISTINCT universe_id) FILTER (universe_id IS NOT NULL) AS universes,
         arg_min(name, (-epoch_us(ts), -run_id, category)) AS name
  FROM game_snapshots GROUP BY place_id),
n AS (SELECT *, regexp_replace(lower(name), '[^\p{L}\p{N}]', '', 'g') AS plain FROM p),
g AS (
  SELECT *, CASE WHEN length(plain) <= 3 THEN [plain]
                 ELSE list_distinct(list_transform(range(1, length(plain) - 1), lambda i: substring(plain, i, 3))) END AS pieces
  FROM n WHERE plain <> ''),
m AS (
  SELECT a.place_id, a.name, a.first_ts, b.place_id AS original_place_id, b.name AS original_name, b.first_ts AS original_ts,
         len(list_intersect(a.pieces, b.pieces)) AS common, len(a.pieces) + len(b.pieces) AS total
  FROM g a JOIN g b ON (b.first_ts, b.place_id) < (a.first_ts, a.place_id)
  WHERE NOT coalesce(list_has_any(a.universes, b.universes), false))
SELECT place_id, name, first_ts, original_place_id, original_name, common / (total - common) AS similarity
FROM m WHERE 10 * common >= 8 * (total - common)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY common / (total - common) DESC, original_ts, original_place_id) = 1
