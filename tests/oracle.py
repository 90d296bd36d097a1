"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["category_rules", "game_snapshots", "listing_docs", "universe_responses", "detail_responses"]
UTC = dt.timezone.utc


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    con.close()
    return cols, rows


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return v.astimezone(UTC).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), places)
    return v


def as_multiset(rows, cols, places=6):
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            r = r.asDict(recursive=True)
        out.append(tuple(norm(r[c], places) for c in cols))
    return sorted(out, key=repr)


def diff(expected, got, limit=5):
    e, g = list(expected), list(got)
    missing = [x for x in e if x not in g][:limit]
    extra = [x for x in g if x not in e][:limit]
    return f"{len(e)} expected vs {len(g)} got; missing {missing}; unexpected {extra}"
