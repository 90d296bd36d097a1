"""Reruns that yield fewer rows, and rule tables too large to broadcast, on rows made up here."""

import datetime as dt
import json

import pytest

from trendlens.plans import ingest
from trendlens.sources.schemas import CATEGORY_RULES, DETAIL_RESPONSES, LISTING_DOCS, UNIVERSE_RESPONSES
from trendlens.sources.tables import read_store, read_table

T0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def _runs(spark, listings, min_players, categories=None):
    docs = spark.createDataFrame([(run, T0, T0, json.dumps({"games": games})) for run, games in listings.items()], LISTING_DOCS)
    rules = spark.createDataFrame([("cars", "Cars", min_players, ["car"]), ("cats", "Cats", min_players, ["cat"])], CATEGORY_RULES)
    return ingest.LandedRuns(docs, spark.createDataFrame([], UNIVERSE_RESPONSES), spark.createDataFrame([], DETAIL_RESPONSES),
                             rules, categories, persist=False)


def test_a_rerun_leaves_exactly_its_new_rows(spark, tmp_path):
    out = str(tmp_path)

    def stored():
        kept = {(r["run_id"], r["category"], r["place_id"]) for r in read_store(spark, f"{out}/store").collect()}
        return kept, {(r["run_id"], r["raw_key"]) for r in ingest.read_quarantine(spark, f"{out}/listing_quarantine").collect()}

    games = {"1": ["car", 90], "2": ["cat", 20], "3": None}
    ingest.ingest_runs(_runs(spark, {7: games, 8: games, 9: games}, 10), out)
    before = {(run, *g) for run in (7, 8, 9) for g in (("cars", 1), ("cats", 2))}
    assert stored() == (before, {(7, "3"), (8, "3"), (9, "3")})

    del games["3"]
    ingest.ingest_runs(_runs(spark, {7: games, 9: games}, 50), out)
    assert stored() == (before - {(7, "cats", 2), (9, "cats", 2)}, {(8, "3")})

    # only the requested category is replaced
    ingest.ingest_runs(_runs(spark, {8: {}}, 50, ["cats"]), out)
    assert stored() == ({(7, "cars", 1), (8, "cars", 1), (9, "cars", 1)}, set())
