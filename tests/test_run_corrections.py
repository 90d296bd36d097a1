"""Streamed results after runs were collected again equal the batch results; all rows are made up here."""

import random

import pytest

from helpers import snapshot_rows, ts
from oracle import as_multiset, diff
from trendlens.operators.series import WHOLE_SERIES, with_prior
from trendlens.plans import dashboard, ingest, movers
from trendlens.sources.tables import STORE_KEYS, read_store
from trendlens.streaming.refresh import ALERT_SCHEMA, CARD_SCHEMA, MOVER_SCHEMA, growth_jumps, refresh_stream


def _compare(spark, refresh, current):
    pairs = [(dashboard.game_cards(current), refresh.cards.read(CARD_SCHEMA), CARD_SCHEMA),
             (movers.top_movers(current, movers.latest_ts(current), 24), refresh.movers.read(MOVER_SCHEMA), MOVER_SCHEMA),
             (growth_jumps(current), refresh.alerts.read(ALERT_SCHEMA), ALERT_SCHEMA)]
    for batch, streamed, schema in pairs:
        e, g = (as_multiset(df.collect(), schema.names) for df in (batch, streamed))
        assert e and e == g, diff(e, g)


def _runs(days, places=(1, 2, 3), seed=1):
    rng = random.Random(seed)
    return {100 + day: [dict(category="ab"[p % 2], place_id=p, player_count=rng.randint(501, 3000), ts=ts(1 + day % 28, month=1 + day // 28), run_id=100 + day)
                        for p in places] for day in days}


@pytest.mark.parametrize("max_files", [None, 1])
def test_a_run_that_arrives_again_replaces_its_rows(spark, tmp_path, max_files):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))

    def land(runs):
        snapshot_rows(spark, [row for rows in runs.values() for row in rows]).coalesce(1).write.mode("append").parquet(landing)

    def refresh():
        return refresh_stream(spark, landing, out, ckpt, max_files_per_trigger=max_files)[1]

    # more samples than a card shows, so that a lost one is replaced by an older one
    current = _runs(range(65))
    current[100].append(dict(category="a", place_id=9, player_count=900, ts=current[100][0]["ts"], run_id=100))
    land(current)
    refresh()
    # a changed count, a game gone from one run, one gone altogether, and a run that is new
    again = _runs([0, 50, 64, 65], places=(2, 3, 4), seed=5)
    again[100 + 64] = again[100 + 64][:1]
    land(again)
    state = refresh()
    current |= again
    expected = snapshot_rows(spark, [row for rows in current.values() for row in rows])
    _compare(spark, state, expected)
    assert state.cards.read(CARD_SCHEMA).filter("place_id = 9").isEmpty()
    # the same correction once more changes nothing
    land(again)
    _compare(spark, refresh(), expected)


def test_refresh_follows_the_store_through_reruns(spark, tmp_path):
    store, out, ckpt = (str(tmp_path / name) for name in ("store", "out", "ckpt"))
    rules = spark.createDataFrame([("a",), ("b",)], "category string")

    def collect(runs):
        rows = snapshot_rows(spark, [row for rows in runs.values() for row in rows])
        ingest.append_snapshots(rows, store, spark.createDataFrame([(r,) for r in runs], "run_id long"), rules)

    collect(_runs(range(4)))
    refresh_stream(spark, store, out, ckpt, run_keys=STORE_KEYS)
    collect(_runs([1, 3], places=(2,), seed=8))      # nothing left in category b
    _, state = refresh_stream(spark, store, out, ckpt, run_keys=STORE_KEYS)
    _compare(spark, state, read_store(spark, store))
    assert state.snapshots().count() == read_store(spark, store).count() == 8


def test_alerts_take_one_shuffle_while_a_task_can_sort_a_series(spark):
    samples = snapshot_rows(spark, [row for rows in _runs(range(40)).values() for row in rows * 2])
    plan = growth_jumps(samples)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    cut, whole = (as_multiset(with_prior(samples, ["player_count"], bucket_micros=width).collect(), [*samples.columns, "prior"])
                  for width in (None, WHOLE_SERIES))
    assert cut == whole and len(whole) == 120
