"""Forecasts, copied names, previews of rule changes, thinning and unusable batches."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import series_rows, snapshot_rows, ts
from oracle import as_multiset
from trendlens.plans import copycats, dashboard, forecast, history, ingest, movers, store
from trendlens.sources.landed import parse_listing
from trendlens.sources.schemas import CATEGORY_RULES
from trendlens.sources.tables import read_rules, read_snapshots, read_table


def test_forecast_beats_repeating_the_last_day(spark, sf_dir):
    snaps = read_snapshots(spark, sf_dir).persist()
    as_of = movers.latest_ts(snaps) - dt.timedelta(days=7)
    found = forecast.forecast_players(snaps, as_of).persist()
    day = F.to_date("ts").alias("day")
    peaks = snaps.groupBy("category", "place_id", day).agg(F.max("player_count").alias("peak")).persist()
    known = snaps.filter(F.col("ts") <= F.lit(as_of)).groupBy("category", "place_id", day).agg(F.max("player_count").alias("peak"))
    last = known.groupBy("category", "place_id").agg(F.max_by("peak", "day").alias("last"))
    compared = found.join(peaks, ["category", "place_id", "day"]).join(last, ["category", "place_id"]).select(
        F.count("*").alias("n"), *(F.avg(F.abs(F.ln((F.col(c) + 1) / (F.col("peak") + 1)))).alias(c) for c in ("forecast_players", "last"))).first()
    assert compared.n >= 1000 and compared.forecast_players <= 0.9 * compared.last
    assert found.count() == 7 * last.count()
    # what is not known yet has no influence, nor have repeated rows
    before = snaps.filter(F.col("ts") <= F.lit(as_of))
    again = forecast.forecast_players(before.union(before), as_of)
    assert as_multiset(again.collect(), found.columns) == as_multiset(found.collect(), found.columns)


def test_forecast_of_short_and_old_series(spark):
    rows = snapshot_rows(spark, series_rows(spark, [100, 100]) + [dict(place_id=2, player_count=7, ts=ts(1, month=1), run_id=1)])
    found = {(r.place_id, r.day): r.forecast_players for r in forecast.forecast_players(rows, ts(2, 23)).collect()}
    assert len(found) == 14 and min(d for _, d in found) == dt.date(2026, 5, 3)
    assert all(math.isclose(v, {1: 100, 2: 7}[place]) for (place, _), v in found.items())
    assert forecast.forecast_players(rows.limit(0), ts(2)).isEmpty()


def test_originals_of_copied_names(spark):
    # made-up games: (place, day first seen, universe, name)
    games = [(1, 1, 10, "Sky Tower Race!"), (2, 2, 10, "SKY TOWER RACE"), (3, 3, 30, "sky-tower race"), (4, 3, 40, "Sky Tower Races"),
             (5, 1, 50, "Ab"), (6, 2, None, "a b"), (7, 1, None, "🔥!"), (8, 2, None, "🔥"), (9, 9, None, "Other")]
    rows = [dict(place_id=p, player_count=5, ts=ts(day), run_id=day, universe_id=u, name=name) for p, day, u, name in games]
    rows += [dict(place_id=3, player_count=5, ts=ts(4), run_id=4, universe_id=None, name="sky tower race"), rows[0]]
    found = {r.place_id: (r.original_place_id, round(r.similarity, 3)) for r in copycats.copycat_games(snapshot_rows(spark, rows)).collect()}
    # 2 is the same game as 1; 4 shares 10 of 11 pieces
    assert found == {3: (1, 1.0), 4: (1, 0.909), 6: (5, 1.0)}
    assert copycats.copycat_games(snapshot_rows(spark, rows).limit(0)).isEmpty()


@pytest.mark.parametrize("limit", [200, 3])
def test_rule_change_preview(spark, odd_dir, monkeypatch, limit):
    monkeypatch.setattr(ingest.top_candidates, "__defaults__", (limit,))
    entries = parse_listing(read_table(spark, odd_dir, "listing_docs")).persist()
    rules = read_rules(spark, odd_dir)
    other = rules.withColumn("min_players", F.lit(2670).cast("long")).filter("category != 'pets'").union(
        spark.createDataFrame([("new", "New", 1, ["a"])], CATEGORY_RULES))

    def candidates(table):
        best = ingest.best_candidates(ingest.top_candidates(ingest.classify_listing(entries, table)))
        return {(r.run_id, r.category, r.place_id, r.name, r.players) for r in best.collect()}

    def preview(a, b):
        return {(r.run_id, r.category, r.place_id, r["name"], r.players, r.change) for r in ingest.rule_change_preview(entries, a, b).collect()}

    old, new = candidates(rules), candidates(other)
    places_old, places_new = ({row[:3] for row in rows} for rows in (old, new))
    expected = {(*row, "added") for row in new if row[:3] not in places_old} | {(*row, "dropped") for row in old if row[:3] not in places_new}
    assert expected and preview(rules, other) == expected
    assert preview(other, rules) == {(*row[:-1], {"added": "dropped", "dropped": "added"}[row[-1]]) for row in expected}
    assert not preview(rules, rules)


def test_thinning_keeps_what_the_dashboard_and_the_reports_show(spark, sf_dir, tmp_path):
    snaps = read_snapshots(spark, sf_dir).persist()
    as_of, path = movers.latest_ts(snaps), str(tmp_path)
    store.thin_snapshot_store(snaps, path, as_of)
    thinned = store.read_compacted_store(spark, path).persist()
    assert thinned.count() < snaps.count()
    for job in (dashboard.game_cards, history.daily_top_games, lambda s: movers.top_movers(s, as_of, 24), lambda s: movers.top_movers(s, as_of, 168),
                lambda s: dashboard.all_time_peaks(s).select("category", "place_id", "peak_players", "peak_ts")):
        a, b = job(snaps), job(thinned)
        assert as_multiset(a.collect(), a.columns) == as_multiset(b.collect(), b.columns)
    store.thin_snapshot_store(thinned, path, as_of)
    assert as_multiset(store.read_compacted_store(spark, path).collect(), thinned.columns) == as_multiset(thinned.collect(), thinned.columns)
