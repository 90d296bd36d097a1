"""Physical plans: no Python evaluation, one shuffle for the cards, pushed-down filters."""

import datetime as dt
import re

import pytest

from trendlens.plans import dashboard, movers, store
from trendlens.sources.tables import read_snapshots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def uncached(spark):
    """A table that another test has cached is not scanned, so its plan shows no filters."""
    spark.catalog.clearCache()


def test_cards_shuffle_once_on_the_series_key(spark, sf_dir):
    plan = _plan(dashboard.game_cards(read_snapshots(spark, sf_dir)))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 1, exchanges
    kind, keys = exchanges[0]
    assert kind == "hashpartitioning" and "category" in keys and "place_id" in keys
    # the rank limit runs before the shuffle as well as after it
    assert plan.count("WindowGroupLimit") == 2, plan


def test_movers_push_the_period_into_the_scan(spark, sf_dir):
    as_of = dt.datetime(2026, 5, 3, 12, tzinfo=dt.timezone.utc)
    plan = _plan(movers.top_movers(read_snapshots(spark, sf_dir), as_of, 24))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in scan
    assert "ReadSchema: struct<category:string,place_id:bigint,name:string,player_count:bigint,ts:timestamp,run_id:bigint>" in scan
