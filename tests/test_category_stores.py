"""Separately kept category stores are read as one table; all rows are made up here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trendlens.functions.text import iso_utc
from trendlens.plans.dashboard import game_cards
from trendlens.sources.schemas import CATEGORY_RULES
from trendlens.sources.tables import category_store_path, combine_category_stores, read_category_stores, read_store

COLUMNS = ("place_id long, universe_id long, name string, player_count long, visits long, favorites long, "
           "up_votes long, down_votes long, ts string")
NAMES = ["pets", "PETS", "a b+c%20/d=é", "_hidden", "empty"]


def _write(spark, folder, category, times, count=5):
    rows = [(place, None, " Name ", count, 0, None, None, None, ts) for place, ts in enumerate(times)]
    spark.createDataFrame([*rows, *rows[:1]], COLUMNS).write.mode("overwrite").parquet(category_store_path(folder, category))


def _rules(spark, names):
    return spark.createDataFrame([(n, n, None, []) for n in names], CATEGORY_RULES)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stores_keep_every_row_and_instant(spark, tmp_path, zone):
    # hours that New York's clock repeats and skips
    times = ["2026-11-01T05:30:00.000001+00:00", "2026-11-01T06:30:00+00:00", "2026-03-08T07:30:00.120000+00:00"]
    folder = str(tmp_path)
    for name in [*NAMES[:4], "not configured"]:
        _write(spark, folder, name, times)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = read_category_stores(spark, folder, _rules(spark, NAMES)).withColumn("text", iso_utc(F.col("ts"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = [(name, place, " Name ", 0, ts) for name in NAMES[:4] for place, ts in [*enumerate(times), (0, times[0])]]
    assert sorted((r.category, r.place_id, r.name, r.visits, r.text) for r in rows) == sorted(expected)


def test_combined_store_feeds_the_dashboard_and_can_be_combined_again(spark, tmp_path):
    stores, combined = str(tmp_path / "stores"), str(tmp_path / "combined")
    rules = _rules(spark, NAMES)
    combine_category_stores(spark, stores, rules, combined)
    assert read_store(spark, combined).isEmpty()
    days = [f"2026-01-0{day}T09:00:00+00:00" for day in (1, 2, 3)]
    for upto in (2, 3):
        for name in ("pets", "PETS"):
            _write(spark, stores, name, days[:upto])
        combine_category_stores(spark, stores, rules, combined)
        rows = read_store(spark, combined).collect()
        assert len(rows) == 2 * (upto + 1)
        assert {r.run_id for r in rows} == {int(dt.datetime.fromisoformat(d).timestamp()) * 10**6 for d in days[:upto]}
    assert game_cards(read_store(spark, combined)).count() == 6


def test_runs_share_files_and_a_write_leaves_the_others_alone(spark, tmp_path):
    from trendlens.plans.ingest import append_snapshots
    path = str(tmp_path / "store")
    rows = spark.range(4000).select(
        F.concat(F.lit("c"), F.col("id") % 8).alias("category"), F.col("id").alias("place_id"), F.lit(None).cast("long").alias("universe_id"),
        F.lit("x").alias("name"), F.lit(7).cast("long").alias("player_count"), *(F.lit(None).cast("long").alias(c) for c in ("visits", "favorites", "up_votes", "down_votes")),
        F.timestamp_seconds(F.col("id") % 500).alias("ts"), (F.col("id") % 500).alias("run_id"))
    append_snapshots(rows, path)
    files = {name for _, _, names in os.walk(path) for name in names if name.endswith(".parquet")}
    assert len(files) <= 4 and read_store(spark, path).count() == 4000
    append_snapshots(rows.filter("run_id = 3 and place_id > 10"), path)
    assert files < {name for _, _, names in os.walk(path) for name in names}
    assert read_store(spark, path).count() == 3999
    assert read_store(spark, path, ["c1"]).filter("category != 'c1'").isEmpty()
