-- Every configured category with label, game count and place ids in card order.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC, run_id DESC) AS rn
                               FROM game_snapshots) WHERE rn = 1),
per AS (SELECT category, count(*) AS total_games, list(place_id ORDER BY player_count DESC, place_id) AS place_ids
        FROM latest GROUP BY category)
SELECT r.category, r.label, coalesce(per.total_games, 0) AS total_games,
       coalesce(per.place_ids, CAST([] AS BIGINT[])) AS place_ids
FROM category_rules r LEFT JOIN per USING (category)
