"""Rendered messages, the dashboard export, and idempotent store writes."""

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from helpers import series_rows, snapshot_rows
from oracle import as_multiset
from trendlens.functions.text import iso_utc
from trendlens.plans import dashboard, ingest, movers, store
from trendlens.sources.schemas import CATEGORY_RULES, SNAPSHOT_COLUMNS
from trendlens.sources.tables import publish, published, read_rules, read_snapshots, read_store

UTC = dt.timezone.utc


# invented movers exercising every trend symbol, grouping, padding, signs and name cleaning
MOVERS = [("c", 1, 1, "a*b_c", 950, 900, 0.0), ("c", 2, 2, "\U0001F600" * 45, 1234567, 1000, -5.1),
          ("c", 3, 3, "__x**", 12, 600, 50.0), ("c", 4, 4, "Fire", 1000, 800, 20.0), ("c", 5, 5, "Up", 12345, 11000, 5.0)]
ENTRIES = {
    1: "➡️ *ab c*\n   `   950` players (+0.0%)",
    2: "📉 *" + "😀" * 40 + "*\n   `1,234,567` players (-5.1%)",
    3: "🚀 *  x*\n   `    12` players (+50.0%)",
    4: "🔥 *Fire*\n   ` 1,000` players (+20.0%)",
    5: "📈 *Up*\n   `12,345` players (+5.0%)",
}


def _movers(spark):
    return spark.createDataFrame(MOVERS, "category string, rank int, place_id long, name string, current long, "
                                         "old long, growth double")


def test_entries_are_rendered_as_written_out_here(spark):
    assert {r["rank"]: r["entry"] for r in movers.mover_entries(_movers(spark)).collect()} == ENTRIES


def test_reports_cover_every_category(spark):
    rules = spark.createDataFrame([("c", "Cars", None, ["car"]), ("d", "Dogs", None, ["dog"])], CATEGORY_RULES)
    reports = {r["category"]: r for r in movers.mover_report(movers.mover_entries(_movers(spark)), rules).collect()}
    assert reports["c"]["message"] == "\n".join(["🎮 *Cars — Top movers (since yesterday)*", "", *(ENTRIES[i] for i in range(1, 6))])
    assert reports["d"]["message"] == ("*Dogs — Top movers (since yesterday)*\n\n"
                                       "No movers to report: no game has two samples in this period.")
    assert (reports["c"]["movers"], reports["d"]["movers"]) == (5, 0)


def test_iso_utc_omits_a_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 1, 9, tzinfo=UTC),),
                                (dt.datetime(2026, 5, 1, 9, 0, 1, 2500, tzinfo=UTC),)], "ts timestamp")
    got = [r[0] for r in df.select(iso_utc(F.col("ts"))).collect()]
    assert got == ["2026-05-01T09:00:00+00:00", "2026-05-01T09:00:01.002500+00:00"]
    assert [dt.datetime(2026, 5, 1, 9, tzinfo=UTC).isoformat(),
            dt.datetime(2026, 5, 1, 9, 0, 1, 2500, tzinfo=UTC).isoformat()] == got


def test_dashboard_export_keeps_nulls_and_orders_cards(spark, sf_dir):
    snaps = read_snapshots(spark, sf_dir)
    rules = read_rules(spark, sf_dir)
    cards = dashboard.game_cards(snaps)
    out = tempfile.mkdtemp(prefix="export-")
    target = dashboard.write_dashboard(cards, rules, out, dt.datetime(2026, 5, 5, tzinfo=UTC))
    pointer = published(spark, out)
    assert pointer["export_id"] in target and pointer["updated_at"] == "2026-05-05T00:00:00+00:00"
    lines = [json.loads(line) for f in glob.glob(f"{target}/cards/*/*.json") for line in open(f)]
    assert len(lines) == cards.count()
    assert all("growth_24h" in c and "visits" in c for c in lines)
    assert any(c["growth_24h"] is None for c in lines)
    assert all(c["peak_ts"].endswith("+00:00") for c in lines)
    cats = [json.loads(line) for f in glob.glob(f"{target}/categories/*.json") for line in open(f)]
    assert {c["category"] for c in cats} == {r["category"] for r in rules.collect()}
    for c in cats:
        mine = [json.loads(line) for f in glob.glob(f"{target}/cards/category={c['category']}/*.json")
                for line in open(f)]
        mine.sort(key=lambda x: x["rank"])
        assert [x["place_id"] for x in mine] == c["place_ids"]
        assert [x["rank"] for x in mine] == list(range(1, len(mine) + 1))


def test_export_before_any_snapshot(spark, sf_dir):
    empty = read_store(spark, os.path.join(tempfile.mkdtemp(), "no-store-yet"))
    rules = read_rules(spark, sf_dir)
    out = tempfile.mkdtemp(prefix="export-empty-")
    target = dashboard.write_dashboard(dashboard.game_cards(empty), rules, out)
    cats = [json.loads(line) for f in glob.glob(f"{target}/categories/*.json") for line in open(f)]
    assert len(cats) == rules.count() and all(c["total_games"] == 0 and c["place_ids"] == [] for c in cats)


def test_dashboard_document_nests_cards(spark):
    snaps = snapshot_rows(spark, series_rows(spark, [100, 200], place_id=1, category="a")
                          + series_rows(spark, [300], place_id=2, category="a"))
    rules = spark.createDataFrame([("a", "A", None, ["x"]), ("b", "B", 10, [])], CATEGORY_RULES)
    doc = json.loads(dashboard.dashboard_document(dashboard.game_cards(snaps), rules, "2026-05-05T00:00:00+00:00")
                     .first()["document"])
    assert doc["updated_at"] == "2026-05-05T00:00:00+00:00"
    assert doc["categories"]["b"] == {"label": "B", "total_games": 0, "games": []}
    games = doc["categories"]["a"]["games"]
    assert [g["place_id"] for g in games] == [2, 1] and games[0]["growth_24h"] is None
    assert games[1]["history"][1] == {"ts": "2026-05-02T09:00:00+00:00", "players": 200}


def test_store_append_is_idempotent_per_run(spark, sf_dir):
    from trendlens.sources.tables import read_table
    runs = ingest.LandedRuns(*(read_table(spark, sf_dir, t) for t in
                               ["listing_docs", "universe_responses", "detail_responses", "category_rules"]),
                             persist=False)
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "store")
    rows = runs.snapshots()
    ingest.append_snapshots(rows, path)
    ingest.append_snapshots(rows, path)
    assert read_store(spark, path).count() == rows.count()


def test_compaction_reruns_to_the_same_rows(spark, odd_dir):
    snaps = read_snapshots(spark, odd_dir)
    base = tempfile.mkdtemp(prefix="compact-")
    store.compact_snapshot_store(snaps, f"{base}/one")
    first = store.read_compacted_store(spark, f"{base}/one")
    store.compact_snapshot_store(first, f"{base}/two")
    second = store.read_compacted_store(spark, f"{base}/two")
    a = as_multiset(first.collect(), SNAPSHOT_COLUMNS)
    assert a == as_multiset(second.collect(), SNAPSHOT_COLUMNS)
    assert len(a) == snaps.select("run_id", "category", "place_id").distinct().count()
    missing = store.read_compacted_store(spark, f"{base}/never-written")
    assert missing.count() == 0 and missing.columns == SNAPSHOT_COLUMNS


def test_category_id_lists_are_assembled_from_ordered_chunks(spark, sf_dir):
    from trendlens.sources.tables import read_rules, read_snapshots
    cards = dashboard.game_cards(read_snapshots(spark, sf_dir)).select("category", "place_id", "players").cache()
    rules = read_rules(spark, sf_dir)
    expected = {}
    for r in cards.collect():
        expected.setdefault(r["category"], []).append((-r["players"], r["place_id"]))
    got = {r["category"]: (r["total_games"], r["place_ids"])
           for r in dashboard.dashboard_categories(cards, rules, chunk=7).collect()}
    assert {c for c, (n, _) in got.items() if n} == set(expected)
    for cat, (n, ids) in got.items():
        want = [p for _, p in sorted(expected.get(cat, []))]
        assert (n, ids) == (len(want), want)
    cards.unpersist()


def test_the_previous_version_stays_until_the_next_is_published(spark, tmp_path):
    path = str(tmp_path / "result")
    assert published(spark, path) is None
    for version in ("a", "b"):
        publish(spark, path, {"version": version})
    (tmp_path / "result" / "_current" / "_temporary").mkdir()   # what a writer leaves that stops midway
    assert published(spark, path)["version"] == "b"
