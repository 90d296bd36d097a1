"""Series operators and rounding against brute force, on skewed and ragged inputs."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import snapshot_rows
from trendlens.functions.numeric import round2
from trendlens.operators.ranking import rank_within, top_k
from trendlens.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR
from trendlens.operators.series import (MIN_BUCKET_MICROS, bucket_width, latest_rows, series_tail,
                                        with_prior)

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _rows(seed=7):
    """A hot series with many samples per day, sparse series, repeats and shared start times."""
    rnd = random.Random(seed)
    rows = []
    for i in range(900):  # the hot game: many samples per day over ten days
        rows.append(dict(category="hot", place_id=1, player_count=rnd.randint(1, 9000),
                         ts=T0 + dt.timedelta(minutes=16 * i), run_id=10_000 + i, name=f"n{i % 3}"))
    for p in range(2, 40):  # sparse games, gaps of several days
        t = T0
        for j in range(rnd.randint(1, 12)):
            t += dt.timedelta(hours=rnd.choice([1, 5, 30, 80]))
            rows.append(dict(category=rnd.choice(["a", "b"]), place_id=p, player_count=rnd.randint(0, 20000),
                             ts=t, run_id=50_000 + p * 100 + j, name=rnd.choice(["x", "y"])))
    rows += [dict(r) for r in rnd.sample(rows, 60)]  # verbatim repeats
    return rows


def _brute_prior(rows, cond=None):
    seen = {}
    for r in {(r["category"], r["place_id"], r["run_id"]): r for r in rows}.values():
        seen.setdefault((r["category"], r["place_id"]), []).append(r)
    out = {}
    for key, rs in seen.items():
        rs.sort(key=lambda r: (r["ts"], r["run_id"]))
        best = None
        for r in rs:
            out[(key, r["run_id"])] = None if best is None else (best["ts"], best["run_id"], best["player_count"])
            if cond is None or cond(r):
                best = r
    return out


def test_with_prior_matches_brute_force(spark):
    rows = _rows()
    df = snapshot_rows(spark, rows)
    got = {((r["category"], r["place_id"]), r["run_id"]):
           None if r["prior"] is None else (r["prior"]["ts"].replace(tzinfo=UTC), r["prior"]["run_id"],
                                            r["prior"]["player_count"])
           for r in with_prior(df, ["player_count"]).collect()}
    assert got == _brute_prior(rows)
    low = with_prior(df, ["player_count"], cond=F.col("player_count") < 3000).collect()
    got_low = {((r["category"], r["place_id"]), r["run_id"]):
               None if r["prior"] is None else (r["prior"]["ts"].replace(tzinfo=UTC), r["prior"]["run_id"],
                                                r["prior"]["player_count"]) for r in low}
    assert got_low == _brute_prior(rows, lambda r: r["player_count"] < 3000)


@pytest.mark.parametrize("width", [7 * 60 * 1_000_000, MICROS_PER_HOUR, MICROS_PER_DAY, 7 * MICROS_PER_DAY])
def test_with_prior_does_not_depend_on_bucket_width(spark, width):
    rows = _rows()
    df = snapshot_rows(spark, rows)
    got = {((r["category"], r["place_id"]), r["run_id"]):
           None if r["prior"] is None else (r["prior"]["ts"].replace(tzinfo=UTC), r["prior"]["run_id"],
                                            r["prior"]["player_count"])
           for r in with_prior(df, ["player_count"], bucket_micros=width).collect()}
    assert got == _brute_prior(rows)


def test_bucket_width_narrows_as_runs_multiply(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [dict(place_id=1, player_count=1, ts=start + dt.timedelta(hours=i), run_id=i) for i in range(240)]
    df = snapshot_rows(spark, rows)
    assert bucket_width(df) == MICROS_PER_DAY
    span = 239 * MICROS_PER_HOUR
    # the run count is estimated, so the width is checked within the estimate's error
    assert bucket_width(df, target=12) == pytest.approx(span * 12 / 240, rel=0.1)
    assert bucket_width(df, target=1) == pytest.approx(span / 240, rel=0.1)
    dense = [dict(r, ts=start + dt.timedelta(milliseconds=40 * r["run_id"])) for r in rows]
    assert bucket_width(snapshot_rows(spark, dense), target=1) == MIN_BUCKET_MICROS
    assert bucket_width(snapshot_rows(spark, [])) == MICROS_PER_DAY


def test_latest_and_tail_ignore_repeats(spark):
    rows = _rows(11)
    df = snapshot_rows(spark, rows)
    newest = {(r["category"], r["place_id"]): r["run_id"] for r in latest_rows(df, cols=["player_count"]).collect()}
    tail = series_tail(df, 5).collect()
    by_key = {}
    for r in {(r["category"], r["place_id"], r["run_id"]): r for r in rows}.values():
        by_key.setdefault((r["category"], r["place_id"]), []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r["ts"], r["run_id"]))
        assert newest[key] == rs[-1]["run_id"]
        kept = sorted(t["run_id"] for t in tail if (t["category"], t["place_id"]) == key)
        assert kept == sorted(r["run_id"] for r in rs[-5:])


def test_rank_within_equals_window_rank(spark):
    rnd = random.Random(3)
    data = [("big" if i % 3 else f"g{i % 7}", i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(data, "grp string, id long, score long").repartition(7)
    order = [F.col("score").desc(), F.col("id")]
    got = {r["id"]: r["rank"] for r in rank_within(df, ["grp"], order, num_partitions=5).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    expected = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == expected


def test_top_k_keeps_first_k(spark):
    df = spark.createDataFrame([("c", i, i % 13) for i in range(500)], "grp string, id long, v long")
    got = sorted((r["rank"], r["id"]) for r in top_k(df, ["grp"], [F.col("v").desc(), F.col("id")], 4).collect())
    assert got == [(1, 12), (2, 25), (3, 38), (4, 51)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 1000 + 0.005),
    st.integers(min_value=-10**5, max_value=10**5).map(lambda k: k / 8)), min_size=1, max_size=40))
def test_round2_equals_python_round(spark_session_for_props, values):
    df = spark_session_for_props.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round2(F.col("x")).alias("r")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]
