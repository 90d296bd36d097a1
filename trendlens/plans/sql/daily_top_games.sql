-- Each category's ten biggest games per UTC day by daily peak.
WITH m AS (SELECT category, place_id, CAST(timezone('UTC', ts) AS DATE) AS day, max(player_count) AS max_players
           FROM game_snapshots GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category, day ORDER BY max_players DESC, place_id) AS INTEGER) AS rank FROM m)
SELECT category, day, rank, place_id, max_players FROM r WHERE rank <= 10
