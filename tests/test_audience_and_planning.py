"""Hours played, effects of updates, merged games, planned lookups and suggested keywords."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from helpers import UTC, snapshot_rows, ts
from oracle import as_multiset
from trendlens.operators.components import connected_components
from trendlens.plans import audience, ingest, planning
from trendlens.sources import landed
from trendlens.sources.schemas import CATEGORY_RULES, DETAIL_RESPONSES, UNIVERSE_RESPONSES
from trendlens.sources.tables import read_rules, read_snapshots, read_table


def components(edges):
    """Smallest node reachable from each node, by following edges one at a time."""
    around = defaultdict(set)
    for a, b in edges:
        if a != b:
            around[a].add(b)
            around[b].add(a)
    found = {}
    for start in sorted(around):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = start
                stack += around[node]
    return found


@pytest.mark.parametrize("edges", [
    [], [(1, 1)], [(2, 1), (1, 2), (1, 2)],
    [(i, i + 1) for i in range(40)],                                        # a chain
    [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(60)],                # a chain in mixed order
    [(0, i) for i in range(2, 30)] + [(i, 100 + i) for i in range(0, 30, 3)],
    [(random.Random(i).randrange(90), random.Random(-i - 1).randrange(90)) for i in range(60)],
])
def test_connected_components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "node long, other long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == components(edges)


def test_hours_are_divided_at_midnight_and_long_gaps_count_for_nothing(spark):
    rows = [dict(place_id=1, player_count=100, ts=ts(1, 18), run_id=1), dict(place_id=1, player_count=200, ts=ts(2, 6), run_id=2),
            dict(place_id=1, player_count=7, ts=ts(2, 6), run_id=2, category="d"),
            dict(place_id=1, player_count=0, ts=ts(9, 6), run_id=3), dict(place_id=1, player_count=9, ts=ts(16, 7), run_id=4),
            dict(place_id=2, player_count=9, ts=ts(1), run_id=1)]
    found = {(r.place_id, r.day.day): (r.hours, r.player_hours) for r in audience.player_hours(snapshot_rows(spark, rows + rows)).collect()}
    assert sorted(found) == [(1, day) for day in range(1, 10)]
    assert found[1, 1] == pytest.approx((6, 6 * 125))
    assert found[1, 2][0] == 24 and found[1, 9][0] == 6
    # the days add up to each covered step's mean count times its hours
    assert sum(h for _, h in found.values()) == pytest.approx(12 * 150 + 168 * 100)


def test_updates_with_odd_times_and_ids(spark):
    # made-up records: only the first two name a game and a time
    body = """{"data": [{"id": 5, "updated": "2026-05-03T12:00:00.1234569Z"}, {"id": 5, "updated": "2026-05-03T12:00:00Z", "name": null},
               {"id": "6", "updated": "2026-05-03T12:00:00Z"}, {"id": 7, "updated": "2026-05-03 12:00"}, {"id": 8}, null, 3,
               {"id": 9, "updated": "2026-02-30T12:00:00Z"}]}"""
    rows = [(1, 0, ts(4), 200, body), (2, 0, ts(4), 200, body), (1, 1, ts(4), 500, body.replace("5", "4")), (1, 2, ts(4), 200, "{'data': []}"),
            (1, 3, ts(4), 200, None)]
    details = spark.createDataFrame(rows, DETAIL_RESPONSES)
    at = dt.datetime(2026, 5, 3, 12, tzinfo=UTC)
    exact = at + dt.timedelta(microseconds=123456)
    assert {(r.universe_id, r.updated_at.astimezone(UTC)) for r in landed.detail_updates(details).collect()} == {(5, at), (5, exact)}
    samples = [dict(place_id=p, universe_id=5, player_count=n, ts=when, run_id=i) for i, (p, n, when) in enumerate([
        (1, 999, at - dt.timedelta(hours=168, microseconds=1)), (1, 0, at - dt.timedelta(hours=168)), (1, 30, at), (2, 40, at),
        (1, 60, at + dt.timedelta(hours=167)), (1, 999, at + dt.timedelta(hours=169))])]
    found = {r.updated_at.astimezone(UTC): r[2:] for r in audience.update_effects(details, snapshot_rows(spark, samples)).collect()}
    assert found == {at: (1, 2, 0.0, 50.0, None), exact: (1, 1, 40.0, 60.0, 50.0)}


def test_lookups_know_only_what_was_learned_before_the_run(spark):
    asked = [(run, place, ts(day)) for run, day in ((1, 3), (2, 5)) for place in (1, 2, 3)]
    candidates = spark.createDataFrame(asked + asked[:1], "run_id long, place_id long, started_at timestamp")
    rows = [dict(place_id=1, universe_id=u, player_count=1, ts=ts(day), run_id=day) for u, day in ((10, 1), (0, 2), (11, 3))]
    replies = [(7, 1, ts(3), 200, '{"universeId": 12}'), (7, 2, ts(4), 200, '{"universeId": 20}'), (8, 2, ts(4, 10), 404, '{"universeId": 21}'),
               (8, 3, ts(1), 200, '{"universeId": null}')]
    plan = planning.plan_universe_lookups(candidates, spark.createDataFrame(replies, UNIVERSE_RESPONSES), snapshot_rows(spark, rows))
    found = {(r.run_id, r.place_id): (r.universe_id, r.learned_at and r.learned_at.astimezone(UTC), r.needs_lookup) for r in plan.collect()}
    nothing = (None, None, True)
    assert found == {(1, 1): (10, ts(1), False), (1, 2): nothing, (1, 3): nothing,
                     (2, 1): (12, ts(3), False), (2, 2): (20, ts(4), False), (2, 3): nothing}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_planned_lookups_of_whole_tables(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    listed = landed.parse_listing(read_table(spark, folder, "listing_docs"))
    starts = {(r.run_id, r.place_id): r.started_at for r in ingest.top_candidates(
        ingest.classify_listing(listed, read_rules(spark, folder))).collect()}
    learned = defaultdict(set)
    for r in read_snapshots(spark, folder).filter("universe_id > 0").select("place_id", "ts", "universe_id").distinct().collect():
        learned[r.place_id].add((r.ts, r.universe_id))
    replies = read_table(spark, folder, "universe_responses")
    for r in replies.select("place_id", "requested_at", landed.usable_universe(replies["status"], replies["body"]).alias("u")).collect():
        if r.u:
            learned[r.place_id].add((r.requested_at, r.u))
    expected = []
    for (run, place), start in starts.items():
        at, universe = max((x for x in learned[place] if x[0] < start), default=(None, None))
        expected.append(dict(run_id=run, place_id=place, universe_id=universe, learned_at=at, needs_lookup=universe is None))
    found = planning.plan_universe_lookups_job(spark, folder)
    assert expected and as_multiset(found.collect(), found.columns) == as_multiset(expected, found.columns)


def suggestions(entries, rules, min_caught):
    """The suggested keywords, by testing every word of every place for every category."""
    newest = {}
    for e in sorted(entries, key=lambda e: (e["started_at"], e["run_id"], e["src_pos"])):
        newest[e["place_id"]] = (e["name"].lower(), e["players"])
    words = {p: set(re.findall(r"[^\W_]+", name)) for p, (name, _) in newest.items()}
    found = []
    for rule in rules:
        caught = {p for p, (name, _) in newest.items() if any(k in name for k in rule["keywords"] or ())}
        least = 5000 if rule["min_players"] is None else rule["min_players"]
        for word in set().union(*words.values()):
            having = {p for p in words if word in words[p]}
            both, missed = len(having & caught), sum(newest[p][1] >= least for p in having - caught)
            if both >= min_caught and missed and both * len(newest) > len(having) * len(caught):
                found.append(dict(category=rule["category"], word=word, caught=both, missed=missed,
                                  lift=both * len(newest) / (len(having) * len(caught))))
    return found


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("many_rules", [False, True])
def test_suggested_keywords(spark, data_root, table_set, many_rules, monkeypatch):
    if many_rules:
        monkeypatch.setattr(planning, "rules_fit_broadcast", lambda rules: False)
    folder = f"{data_root}/{table_set}"
    entries, rules = landed.parse_listing(read_table(spark, folder, "listing_docs")), read_rules(spark, folder)
    expected = suggestions([r.asDict() for r in entries.collect()], [r.asDict() for r in rules.collect()], 5)
    found = planning.keyword_suggestions(entries, rules)
    assert expected and as_multiset(found.collect(), found.columns) == as_multiset(expected, found.columns)


def test_no_suggestions_from_nothing(spark):
    entries = spark.createDataFrame([], "run_id long, started_at timestamp, src_pos int, place_id long, name string, players long")
    assert planning.keyword_suggestions(entries, spark.createDataFrame([], CATEGORY_RULES)).isEmpty()
