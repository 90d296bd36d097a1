"""Approximate jobs stay within their error bounds against exact answers."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trendlens.functions.timeutil import utc_day
from trendlens.plans import dashboard, history
from trendlens.sources.tables import read_snapshots


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_games_estimate_is_close(spark, data_root, table_set):
    snaps = read_snapshots(spark, f"{data_root}/{table_set}")
    exact = {(r["category"], r["day"]): r["n"] for r in
             snaps.groupBy("category", utc_day(F.col("ts")).alias("day"))
             .agg(F.count_distinct("place_id").alias("n")).collect()}
    got = {(r["category"], r["day"]): r["games_approx"]
           for r in history.approx_distinct_games_daily(snaps).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - n) / n for k, n in exact.items() if n]
    assert all(e <= 0.2 for e in errors)
    assert sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)
    doubled = history.approx_distinct_games_daily(snaps.unionByName(snaps))
    assert {(r["category"], r["day"]): r["games_approx"] for r in doubled.collect()} == got


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_growth_quantiles_lie_near_their_exact_rank(spark, data_root, table_set):
    snaps = read_snapshots(spark, f"{data_root}/{table_set}")
    values = defaultdict(list)
    for r in dashboard.growth_metrics(snaps).filter(F.col("growth_24h").isNotNull()).collect():
        values[r["category"]].append(r["growth_24h"])
    got = {r["category"]: r for r in history.growth_quantiles_approx(snaps).collect()}
    assert got.keys() == values.keys()
    for cat, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[cat]
        assert row["n"] == n
        assert row["p10"] <= row["p50"] <= row["p90"]
        slack = math.ceil(0.01 * n)
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            exact_rank = max(1, math.ceil(q * n))
            ranks = [j + 1 for j, x in enumerate(xs) if x == row[name]]
            assert ranks, (cat, name, row[name])
            assert min(abs(j - exact_rank) for j in ranks) <= slack, (cat, name)
