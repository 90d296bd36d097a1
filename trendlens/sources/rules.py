"""Category rules: the keyword and threshold configuration of each category.

Rules are configuration, not data: they are small, and jobs broadcast them.
Their size is checked before every broadcast so that an unexpectedly large
rule table fails over to a join-based plan instead of exhausting memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.match import effective_min_players

# Upper bounds for broadcasting rules (rows and distinct keywords).
MAX_BROADCAST_RULES = 10_000
MAX_BROADCAST_KEYWORDS = 50_000

# Characters by which names and keywords meet when there are too many keywords to broadcast.
GRAM = 3


class UnknownCategoryError(ValueError):
    """A collection request named a category that has no rule."""


def rules_table(rules: DataFrame) -> DataFrame:
    """category, label, min_players (effective: null means the default), keywords."""
    return rules.select("category", "label",
                        effective_min_players(F.col("min_players")).alias("min_players"),
                        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))


def rule_sizes(rules: DataFrame) -> tuple[int, int]:
    """(number of rules, number of distinct (category, keyword) pairs), one small aggregate."""
    row = rules.select(F.count(F.lit(1)).alias("n"),
                       F.sum(F.size(F.array_distinct(F.coalesce("keywords", F.array())))).alias("k")).first()
    return int(row["n"] or 0), int(row["k"] or 0)


def rules_fit_broadcast(rules: DataFrame) -> bool:
    n, k = rule_sizes(rules)
    return n <= MAX_BROADCAST_RULES and k <= MAX_BROADCAST_KEYWORDS


def require_categories(rules: DataFrame, requested: Iterable[str] | None) -> list[str] | None:
    """Validate a collection request; an unknown category is an error."""
    if requested is None:
        return None
    requested = list(requested)
    known = {r["category"] for r in rules.filter(F.col("category").isin(requested)).select("category").distinct().collect()}
    unknown = [c for c in requested if c not in known]
    if unknown:
        raise UnknownCategoryError(f"no rule for {', '.join(map(str, unknown))}")
    return requested


def with_every_category(df: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per input row and configured category (for reports that list every category)."""
    return df.crossJoin(rules.select("category"))


def keyword_table(rules: DataFrame) -> DataFrame:
    """category, min_players (effective) and keyword: one row per distinct keyword of a rule."""
    return rules_table(rules).select("category", "min_players", F.explode(F.array_distinct("keywords")).alias("keyword"))


def join_keywords(entries: DataFrame, keywords: DataFrame, broadcast: bool) -> DataFrame:
    """Pair every entry with the keywords (``keyword_table``) that its lower-cased name contains.

    With ``broadcast`` the keywords go to every task, for tables that
    ``rules_fit_broadcast`` has checked.  Otherwise both sides meet by the keyword's
    first characters, up to three: a name that contains the keyword contains those too.
    """
    if broadcast:
        return entries.join(F.broadcast(keywords), F.contains(F.lower(entries["name"]), keywords["keyword"]))
    name = F.lower("name")
    starts = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def pieces_of(size: int) -> Column:
        return F.transform(starts, lambda i: F.substring(name, i, F.lit(size)))

    pieces = F.array_distinct(F.concat(F.array(F.lit("")), *map(pieces_of, range(1, GRAM + 1))))
    return (entries.withColumn("gram", F.explode(pieces))
            .join(keywords.withColumn("gram", F.substring("keyword", 1, GRAM)), "gram")
            .filter(F.contains(name, F.col("keyword"))).drop("gram"))
