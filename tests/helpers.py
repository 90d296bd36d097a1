"""Shared helpers for tests: building snapshot rows and comparing frames."""

from __future__ import annotations

import datetime as dt
import math

from trendlens.sources.schemas import GAME_SNAPSHOTS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 9, minute: int = 0, month: int = 5, year: int = 2026) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def snapshot_rows(spark, rows):
    """rows: dicts with at least category, place_id, player_count, ts, run_id."""
    full = []
    for r in rows:
        full.append((r.get("category", "c"), r["place_id"], r.get("universe_id"),
                     r.get("name", f"game {r['place_id']}"), r["player_count"], r.get("visits"),
                     r.get("favorites"), None, None, r["ts"], r["run_id"]))
    return spark.createDataFrame(full, GAME_SNAPSHOTS)


def series_rows(spark, counts, place_id=1, category="c", start=None, step_hours=24):
    start = start or dt.datetime(2026, 5, 1, 9, tzinfo=UTC)
    return [dict(category=category, place_id=place_id, player_count=c,
                 ts=start + dt.timedelta(hours=step_hours * i), run_id=1000 + i)
            for i, c in enumerate(counts)]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return v.astimezone(UTC)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def rows_as_set(rows, columns):
    """Multiset (sorted list) of normalised tuples."""
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            r = r.asDict(recursive=True)
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=repr)
