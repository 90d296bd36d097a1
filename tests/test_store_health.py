"""Category momentum, re-entry gaps and store freshness on small hand-built histories."""

import datetime as dt

import pytest

from helpers import UTC, snapshot_rows, ts
from trendlens.plans import history, store
from trendlens.sources.schemas import CATEGORY_RULES


def test_momentum_counts_steps_on_the_day_they_end(spark):
    rows = [
        dict(place_id=1, player_count=100, ts=ts(1), run_id=1),
        dict(place_id=1, player_count=100, ts=ts(1), run_id=1),   # repeated row
        dict(place_id=1, player_count=150, ts=ts(2), run_id=2),
        dict(place_id=2, player_count=200, ts=ts(1), run_id=1),
        dict(place_id=2, player_count=100, ts=ts(2), run_id=2),
        dict(place_id=2, player_count=100, ts=ts(2, 17), run_id=3),
        dict(place_id=3, player_count=7, ts=ts(2), run_id=2),     # first sample: no step
    ]
    got = {(str(r["day"]), r["games"], r["steps"], r["rising"], r["falling"], r["mean_growth"])
           for r in history.category_momentum(snapshot_rows(spark, rows)).collect()}
    # day 2 steps: +50 %, -50 %, 0 %
    assert got == {("2026-05-02", 2, 3, 1, 1, 0.0)}


def test_reentry_counts_samples_on_both_sides(spark):
    start = dt.datetime(2026, 3, 1, 9, tzinfo=UTC)
    times = [start, start + dt.timedelta(hours=5), start + dt.timedelta(days=9),
             start + dt.timedelta(days=10), start + dt.timedelta(days=10, hours=1)]
    rows = [dict(place_id=5, player_count=10 * (i + 1), ts=t, run_id=i) for i, t in enumerate(times)]
    rows.append(dict(rows[2]))                                     # repeated row after the gap
    rows.append(dict(place_id=6, player_count=1, ts=start, run_id=0))
    got = history.reentry_games(snapshot_rows(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["place_id"], r["players_before"], r["players_after"]) == (5, 20, 30)
    assert (r["samples_before"], r["samples_after"]) == (2, 3)
    assert r["gap_hours"] == pytest.approx(9 * 24 - 5)


def test_reentry_rejects_gaps_shorter_than_a_day(spark):
    with pytest.raises(ValueError):
        history.reentry_games(snapshot_rows(spark, []), gap_hours=12)


def test_freshness_flags_stopped_and_empty_categories(spark):
    rules = spark.createDataFrame([("a", "A", None, ["x"]), ("b", "B", 10, ["y"]), ("e", "E", None, [])],
                                  CATEGORY_RULES)
    rows = [dict(category="a", place_id=1, player_count=5, ts=ts(3), run_id=3),
            dict(category="a", place_id=2, player_count=5, ts=ts(3), run_id=3),
            dict(category="b", place_id=1, player_count=5, ts=ts(1), run_id=1),
            dict(category="zz", place_id=1, player_count=5, ts=ts(4), run_id=4)]  # not configured
    got = {r["category"]: (r["runs"], r["minutes_behind"], r["late"])
           for r in store.store_freshness(snapshot_rows(spark, rows), rules).collect()}
    assert got == {"a": (1, 24 * 60.0, False), "b": (1, 3 * 24 * 60.0, True), "e": (0, None, True)}
    pinned = store.store_freshness(snapshot_rows(spark, rows), rules, as_of=ts(3, 12))
    assert {r["category"]: r["minutes_behind"] for r in pinned.collect()}["a"] == 180.0


def test_overcount_sums_places_beyond_the_largest(spark):
    rows = [dict(place_id=1, universe_id=10, player_count=500, ts=ts(1), run_id=1),
            dict(place_id=1, universe_id=10, player_count=500, ts=ts(1), run_id=1),   # repeated row
            dict(place_id=2, universe_id=10, player_count=500, ts=ts(1), run_id=1),
            dict(place_id=3, universe_id=10, player_count=80, ts=ts(1), run_id=1),
            dict(place_id=4, universe_id=11, player_count=9, ts=ts(1), run_id=1),     # alone
            dict(place_id=5, universe_id=None, player_count=7, ts=ts(1), run_id=1),
            dict(place_id=6, universe_id=None, player_count=7, ts=ts(1), run_id=1),   # no universe
            dict(place_id=1, universe_id=10, player_count=600, ts=ts(2), run_id=2)]
    got = [tuple(r) for r in store.universe_overcount(snapshot_rows(spark, rows)).collect()]
    assert got == [("c", 1, 10, 3, 1080, 580)]
