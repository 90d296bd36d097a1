"""Ingest jobs against the plain-Python statement of the rules, and golden cases."""

import json

import pytest

import ingest_reference as ref
from oracle import as_multiset, diff
from trendlens.plans import ingest
from trendlens.sources import landed as parsers
from trendlens.sources.rules import UnknownCategoryError
from trendlens.sources.schemas import (CATEGORY_RULES, DETAIL_RESPONSES, INGESTED_COLUMNS,
                                       LISTING_DOCS, UNIVERSE_RESPONSES)
from trendlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    tables_dir = f"{data_root}/{request.param}"
    valid, bad, docs = ref.listing(tables_dir)
    rule_rows = ref.rules(tables_dir)
    classified = ref.classify(valid, rule_rows)
    cands = ref.top(classified)
    unis = ref.universes(tables_dir)
    dets = ref.details(tables_dir)
    runs = ingest.LandedRuns(read_table(spark, tables_dir, "listing_docs"),
                             read_table(spark, tables_dir, "universe_responses"),
                             read_table(spark, tables_dir, "detail_responses"),
                             read_table(spark, tables_dir, "category_rules"), persist=False)
    return dict(dir=tables_dir, valid=valid, bad=bad, docs=docs, rules=rule_rows, classified=classified,
                cands=cands, unis=unis, dets=dets, runs=runs)


def _same(expected, got_df, cols):
    e = as_multiset(expected, cols)
    g = as_multiset(got_df.select(*cols).collect(), cols)
    assert e == g, diff(e, g)


def test_parse_listing(case):
    _same(case["valid"], case["runs"].valid, ["run_id", "started_at", "src_pos", "place_id", "name", "players"])


def test_listing_quarantine(case):
    _same(case["bad"], case["runs"].quarantine(), ["run_id", "src_pos", "raw_key", "reason"])


def test_classify_and_top_candidates(case):
    _same(case["classified"], case["runs"].classified,
          ["run_id", "category", "src_pos", "place_id", "name", "players"])
    _same(case["cands"], case["runs"].candidates,
          ["run_id", "category", "rank", "src_pos", "place_id", "name", "players"])


def test_snapshot_rows_and_sources(case):
    best = ref.tag(ref.best_rank(case["cands"]), case["unis"], case["dets"])
    _same(ref.snapshots(best), case["runs"].snapshots(), INGESTED_COLUMNS)
    r = case["runs"]
    _same(best, ingest.candidate_sources(r.candidates, r.universes, r.details),
          ["run_id", "category", "place_id", "rank", "universe_id", "source", "player_count"])
    unresolved = [dict(b, reason="unusable" if b["responded"] else "no_response")
                  for b in best if b["universe_id"] is None]
    _same(unresolved, ingest.unresolved_places(r.candidates, r.universe_responses, r.universes),
          ["run_id", "category", "place_id", "players", "reason"])


def test_funnel(case):
    tagged = ref.tag(case["cands"], case["unis"], case["dets"])
    expected = ref.funnel(case["docs"], case["valid"], case["classified"], tagged, case["rules"])
    _same(expected, case["runs"].funnel(), ingest.FUNNEL_COLUMNS)
    for row in expected:
        assert row["candidates"] == row["resolved"] + row["unresolved"]
        assert row["candidates"] == row["enriched"] + row["fallback"] + row["skipped"] <= 200


# ---------------------------------------------------------------- golden cases

def _golden_tables(spark, entries, lookups, records, min_players=670):
    import datetime as dt
    t0 = dt.datetime(2026, 5, 1, 9, tzinfo=dt.timezone.utc)
    body = '{"success":true,"games":{' + ",".join(f'"{k}":{v}' for k, v in entries) + "}}"
    docs = spark.createDataFrame([(1, t0, t0, body)], LISTING_DOCS)
    uni = spark.createDataFrame([(1, p, t0, 200, json.dumps({"universeId": u})) for p, u in lookups],
                                UNIVERSE_RESPONSES)
    det = spark.createDataFrame([(1, b, t0, 200, json.dumps({"data": recs})) for b, recs in records],
                                DETAIL_RESPONSES)
    rules = spark.createDataFrame([("r", "R", min_players, ["race"])], CATEGORY_RULES)
    return docs, uni, det, rules


def test_golden_ingest(spark):
    # Invented listing entries, lookups and detail records covering each rule of the ingest.
    entries = [("1", '["Sky RACE", 670]'), ("2", '["Terrace", 800, "u"]'), ("3", '["Race X", 900]'),
               ("4", '["Race Y", 700]'), ("5", '["Race Z", 669]'), ("6", '["Golf", 9000]'),
               ("7", '["Race"]'), ("8", "null"), ("9", "17"), ("10", '["Race", null]'), ("x", '["Race", 900]')]
    lookups = [(1, 10), (2, 20), (3, 0), (4, 40)]
    records = [(0, [{"id": 10, "name": "Sky", "playing": 90, "visits": 7},
                    {"id": 20, "name": "Roof", "playing": 0, "visits": 5},
                    {"id": 40, "name": "Y", "playing": 1}]),
               (1, [{"id": 40, "name": "Y", "playing": 2}])]
    docs, uni, det, rules = _golden_tables(spark, entries, lookups, records)
    runs = ingest.LandedRuns(docs, uni, det, rules, persist=False)
    rows = {r["place_id"]: r for r in runs.snapshots().collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert (rows[1]["name"], rows[1]["player_count"], rows[1]["visits"]) == ("Sky", 90, 7)
    assert (rows[2]["name"], rows[2]["player_count"], rows[2]["visits"]) == ("Roof", 800, 5)
    assert rows[3]["universe_id"] is None and rows[3]["player_count"] == 900
    assert rows[4]["player_count"] == 2
    funnel = runs.funnel().first()
    assert (funnel["enriched"], funnel["fallback"], funnel["unresolved"]) == (2, 2, 1)
    reasons = {r["raw_key"]: r["reason"] for r in runs.quarantine().collect()}
    assert reasons == {"7": "short", "8": "not_array", "9": "not_array", "10": "bad_players", "x": "bad_key"}


def test_golden_skipped_with_zero_threshold(spark):
    docs, uni, det, rules = _golden_tables(spark, [("11", '["Race", 0]')], [], [], min_players=0)
    runs = ingest.LandedRuns(docs, uni, det, rules, persist=False)
    assert runs.snapshots().count() == 0
    f = runs.funnel().first()
    assert (f["candidates"], f["skipped"], f["saved"]) == (1, 1, 0)


def test_unknown_category_is_an_error(spark, sf_dir):
    with pytest.raises(UnknownCategoryError):
        ingest.LandedRuns(read_table(spark, sf_dir, "listing_docs"), read_table(spark, sf_dir, "universe_responses"),
                          read_table(spark, sf_dir, "detail_responses"), read_table(spark, sf_dir, "category_rules"),
                          categories=["no-such-category"], persist=False)


def test_repeated_keys_and_ragged_documents(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    bodies = ['{"games":{"5":["a",1],"5":["b",2]," 6 ":["c","3"],"7":["d",1.5],"8":[1,2]}}',
              '{"games":{"1":["a",1]', '{"success":false}', '{"games":[1]}', '[1,2]']
    docs = spark.createDataFrame([(i, t0, t0, b) for i, b in enumerate(bodies)], LISTING_DOCS)
    got = {(r["run_id"], r["src_pos"]): (r["place_id"], r["name"], r["players"])
           for r in parsers.parse_listing(docs).collect()}
    assert got == {(0, 0): (5, "a", 1), (0, 1): (5, "b", 2), (0, 2): (6, "c", 3)}
    bad = {(r["run_id"], r["src_pos"]): r["reason"] for r in parsers.listing_quarantine(docs).collect()}
    assert bad == {(0, 3): "bad_players", (0, 4): "bad_name", (1, None): "invalid_json",
                   (2, None): "no_games", (3, None): "no_games", (4, None): "no_games"}


def test_one_malformed_detail_record_keeps_the_rest(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    # made-up detail batches: the second holds a record whose id is text
    bodies = [(0, '{"data":[{"id":1,"name":"a","playing":5,"description":"long"},{"id":2,"playing":0}]}'),
              (1, '{"data":[{"id":"x","name":"bad"},{"id":3,"name":null,"visits":9},null,7]}')]
    df = spark.createDataFrame([(1, b, t0, 200, body) for b, body in bodies], DETAIL_RESPONSES)
    got = {r["universe_id"]: (r["name"], r["playing"], r["visits"]) for r in parsers.parse_detail_records(df).collect()}
    assert got == {1: ("a", 5, None), 2: (None, 0, None), 3: (None, None, 9)}
