"""The daily cycle publishes one consistent set; the outbox holds each report once."""

import json

import pytest

from helpers import snapshot_rows, ts
from oracle import as_multiset
from trendlens.functions.text import DAILY_SPAN, WEEKLY_SPAN
from trendlens.plans import cycle, ingest, movers
from trendlens.sources.landed import parse_universe_responses
from trendlens.sources.schemas import CATEGORY_RULES, DETAIL_RESPONSES, LISTING_DOCS, UNIVERSE_RESPONSES
from trendlens.sources.tables import read_rules, read_snapshots


def _landed(spark, run_id, day, games):
    rules = spark.createDataFrame([("cars", "Cars", 10, ["car"]), ("cats", "Cats", 10, ["cat"])], CATEGORY_RULES)
    docs = spark.createDataFrame([(run_id, ts(day), ts(day), json.dumps({"games": games}))], LISTING_DOCS)
    return ingest.LandedRuns(docs, spark.createDataFrame([], UNIVERSE_RESPONSES), spark.createDataFrame([], DETAIL_RESPONSES), rules, persist=False)


def _shown(spark, out):
    return {r.category: (r.saved, r.total_games, r.place_ids, r.mover_ids) for r in cycle.cycle_summary(spark, out).collect()}


def test_cycle_stopped_midway_leaves_the_previous_set(spark, tmp_path, monkeypatch):
    # made-up history, of which run 3 is landed again and loses its game in a category without a rule
    out = str(tmp_path)
    history = [dict(category="cars", place_id=1, player_count=1000, ts=ts(1), run_id=1), dict(category="gone", place_id=5, player_count=9, ts=ts(9), run_id=3)]
    cycle.import_history(snapshot_rows(spark, [*history, history[0]]), out)
    assert cycle.cycle_store(spark, out).isEmpty()
    cycle.run_cycle(_landed(spark, 3, 2, {"1": ["car", 2000], "2": ["car", 3000]}), out)
    first = {"cars": (2, 2, [2, 1], [1]), "cats": (0, 0, [], [])}
    assert _shown(spark, out) == first

    later = _landed(spark, 4, 3, {"7": ["cat", 700]})
    for step in ("write_dashboard", "write_reports", "publish"):
        with monkeypatch.context() as patch:
            patch.setattr(cycle, step, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                cycle.run_cycle(later, out)
        assert _shown(spark, out) == first and cycle.cycle_store(spark, out).count() == 3
    for _ in range(2):
        cycle.run_cycle(later, out)
        assert _shown(spark, out) == {"cars": (0, 2, [2, 1], []), "cats": (1, 1, [7], [])}
        assert cycle.cycle_store(spark, out).count() == 4


def test_past_reports_equal_the_reports_of_their_time(spark, odd_dir):
    snaps, rules = read_snapshots(spark, odd_dir).persist(), read_rules(spark, odd_dir)
    reports = movers.past_reports(snaps, rules).persist()
    times = {period: sorted(r[0] for r in reports.filter(f"period = '{period}'").select("report_ts").distinct().collect()) for period in ("daily", "weekly")}
    assert len(times["daily"]) > 100 and all(t.weekday() == 6 for t in times["weekly"])
    columns = ["category", "movers", "place_ids", "message"]
    for period, hours, span in (("daily", 24, DAILY_SPAN), ("weekly", 168, WEEKLY_SPAN)):
        for as_of in (times[period][0], times[period][7], times[period][-1]):
            one = movers.mover_report(movers.mover_entries(movers.top_movers(snaps, as_of, hours)), rules, span)
            past = reports.filter((reports.period == period) & (reports.report_ts == as_of))
            assert as_multiset(past.collect(), columns) == as_multiset(one.collect(), columns)


def test_outbox_holds_one_message_per_report(spark, tmp_path):
    rules = spark.createDataFrame([("c", "C", None, [])], CATEGORY_RULES)
    rows = snapshot_rows(spark, [dict(place_id=1, player_count=600 + day, ts=ts(day), run_id=day) for day in (1, 2, 3)])
    box = str(tmp_path / "outbox")
    assert movers.read_reports(spark, box).isEmpty()
    for snaps in (rows.filter("run_id < 3"), rows, rows.union(rows)):
        movers.write_reports(movers.past_reports(snaps, rules), box)
    assert sorted((r.period, r.report_ts.day, r.movers) for r in movers.read_reports(spark, box).collect()) == [
        ("daily", 1, 0), ("daily", 2, 1), ("daily", 3, 1), ("weekly", 3, 1)]
    assert movers.past_reports(rows.limit(0), rules).isEmpty()


def test_landed_text_is_parsed_once_for_its_value_and_once_for_its_form(spark):
    plan = parse_universe_responses(spark.createDataFrame([], UNIVERSE_RESPONSES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2
