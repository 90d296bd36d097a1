"""Rounding and growth arithmetic.

Two rounding rules are in use.  Dashboard metrics round the *exact* binary
value of a double to two decimals, exact ties to even (the behaviour of
Python's ``round(x, 2)``).  Mover growth rounds to one decimal, halves away from
zero.  Spark's ``round`` and ``bround`` both work on the shortest decimal
string of the double, so ``round(2.675, 2)`` gives 2.68 where the exact value
2.67499999... must give 2.67.  ``round2`` therefore recovers the rounding error
of ``x * 100`` with Dekker's exact product (T. J. Dekker, 1971) and only uses it
to settle values that land exactly on a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles


def _round2_of(x: Column) -> Column:
    p = x * 100.0
    c = x * _SPLIT
    hi = c - (c - x)
    err = (hi * 100.0 - p) + (x - hi) * 100.0
    r = F.rint(p)
    tie = F.abs(r - p) == 0.5
    settled = (F.when(tie & (err > 0), p + 0.5)
                .when(tie & (err < 0), p - 0.5)
                .otherwise(r))
    return settled / 100.0 + 0.0


def round2(x: Column) -> Column:
    """Round a double to 2 decimals by its exact value, exact ties to even; -0 becomes 0.

    The rounding uses its input several times, so the input is bound once as
    the element of a one-item array; nested roundings then stay linear in size
    when Catalyst inlines projections or pushes filters through them.
    """
    return F.get(F.transform(F.array(x.cast("double")), _round2_of), 0)


def pct_raw(new: Column, old: Column) -> Column:
    """Unrounded percentage change ``(new - old) * 100 / old``; null unless old > 0."""
    return F.when(old > 0, ((new - old) * 100).cast("double") / old.cast("double"))


def pct(new: Column, old: Column) -> Column:
    """Percentage change rounded with ``round2``; null unless ``old`` > 0."""
    return round2(pct_raw(new, old))


def mover_growth(current: Column, old: Column) -> Column:
    """Mover growth in percent to one decimal, halves away from zero; null unless old > 0."""
    return F.when(old > 0, F.round((current - old).cast("double") * 100.0 / old.cast("double"), 1))


def visit_ratio(players: Column, visits: Column) -> Column:
    """Current players per 100,000 lifetime visits (dividing first); null unless visits > 0."""
    return F.when(visits > 0, round2(players.cast("double") / visits.cast("double") * 100000.0))


def clean_visits(visits: Column) -> Column:
    """Lifetime visits as shown on a card: zero visits are shown as null (zero favorites stay)."""
    return F.when(visits != 0, visits)
