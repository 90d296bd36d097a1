-- Rule validation: threshold, keyword count, dead and redundant keywords.
WITH k AS (SELECT category, coalesce(min_players, 5000) AS effective_min_players, list_distinct(keywords) AS kws FROM category_rules),
l AS (SELECT *, list_filter(kws, lambda x: lower(x) = x) AS live FROM k)
SELECT category, effective_min_players, CAST(len(kws) AS INTEGER) AS n_keywords,
       list_sort(list_filter(kws, lambda x: lower(x) <> x)) AS dead_keywords,
       list_sort(list_filter(live, lambda x: len(list_filter(live, lambda o: o <> x AND contains(x, o))) > 0)) AS redundant_keywords,
       len(live) = 0 AS matches_nothing
FROM l
