"""Keyword rules: a keyword matches when it is a literal substring of the lower-cased name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MIN_PLAYERS = 5000


def matches_any(name: Column, keywords: Column) -> Column:
    """True when some keyword, as stored, occurs in the lower-cased (untrimmed) name.

    Only the name is lower-cased (full Unicode case mapping), so a keyword with an
    upper-case letter never matches, and 'race' matches 'terrace'.  An empty or
    null keyword list matches nothing.
    """
    lowered = F.lower(name)
    return F.coalesce(F.exists(keywords, lambda k: F.contains(lowered, k)), F.lit(False))


def effective_min_players(min_players: Column, default: int = DEFAULT_MIN_PLAYERS) -> Column:
    """The rule's inclusive threshold on the listing count; null means the default."""
    return F.coalesce(min_players, F.lit(default).cast("long"))


def meets_threshold(players: Column, min_players: Column) -> Column:
    """The listing count reaches the rule's threshold (inclusive; null threshold means the default)."""
    return players >= effective_min_players(min_players)
