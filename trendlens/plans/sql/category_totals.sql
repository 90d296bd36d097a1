-- Distinct games per configured category, plus a total row.
WITH per AS (
  SELECT r.category, r.label, count(DISTINCT s.place_id) AS total_games
  FROM category_rules r LEFT JOIN game_snapshots s ON s.category = r.category
  GROUP BY r.category, r.label)
SELECT category, label, CAST(total_games AS BIGINT) AS total_games FROM per
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(total_games), 0) AS BIGINT) FROM per
