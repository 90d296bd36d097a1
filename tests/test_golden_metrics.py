"""Trend metrics and movers on hand-built series with known answers."""

import datetime as dt

import pytest

from helpers import series_rows, snapshot_rows, ts
from trendlens.plans import dashboard, movers

# (counts oldest first) -> growth_24h, growth_7d, acceleration, avg_growth_7d,
#                          peak, peak position (1-based), pct_from_peak, days_tracked
GOLDEN = [
    ([1000], None, None, None, None, 1000, 1, 0.0, 1),
    ([1000, 1500], 50.0, 50.0, None, None, 1500, 2, 0.0, 2),
    ([1000, 1500, 1200], -20.0, 20.0, -70.0, 15.0, 1500, 2, -20.0, 3),
    ([100, 200, 400, 800, 400, 200, 400, 800, 1000], 25.0, 400.0, -75.0, 37.5, 1000, 9, 0.0, 9),
    ([900, 900, 450], -50.0, -50.0, -50.0, -25.0, 900, 1, -50.0, 3),
    ([9999] + [1000] * 60, 0.0, 0.0, 0.0, 0.0, 1000, 1, 0.0, 60),
    ([0, 500, 1000], 100.0, None, None, 100.0, 1000, 3, 0.0, 3),
    ([4000, 4107], 2.67, 2.67, None, None, 4107, 2, 0.0, 2),
    ([800, 801], 0.12, 0.12, None, None, 801, 2, 0.0, 2),
    ([4000, 4001], 0.03, 0.03, None, None, 4001, 2, 0.0, 2),
]


def test_golden_trend_metrics(spark):
    rows = []
    for i, case in enumerate(GOLDEN):
        rows += series_rows(spark, case[0], place_id=i + 1)
    # a verbatim repeat of one row must not change anything
    rows.append(dict(rows[3]))
    snaps = snapshot_rows(spark, rows)
    cards = {r["place_id"]: r for r in dashboard.game_cards(snaps).collect()}
    for i, (counts, g24, g7, acc, avg, peak, peak_pos, pfp, days) in enumerate(GOLDEN):
        c = cards[i + 1]
        kept = counts[-60:]
        start = len(counts) - len(kept)
        assert (c["growth_24h"], c["growth_7d"], c["acceleration"], c["avg_growth_7d"]) == (g24, g7, acc, avg), counts
        assert c["peak_players"] == peak and c["pct_from_peak"] == pfp and c["days_tracked"] == days
        expected_peak_ts = dt.datetime(2026, 5, 1, 9, tzinfo=dt.timezone.utc) + dt.timedelta(days=start + peak_pos - 1)
        assert c["peak_ts"].replace(tzinfo=dt.timezone.utc) == expected_peak_ts
        assert [h["players"] for h in c["history"]] == kept


def test_golden_movers(spark):
    rows = [
        dict(place_id=1, player_count=1000, ts=ts(15, 9), run_id=1),
        dict(place_id=1, player_count=1500, ts=ts(16, 9), run_id=2),
        dict(place_id=2, player_count=500, ts=ts(15, 9), run_id=1),
        dict(place_id=2, player_count=5000, ts=ts(16, 9), run_id=2),
        dict(place_id=3, player_count=1000, ts=ts(14, 9), run_id=3),
        dict(place_id=3, player_count=2000, ts=ts(16, 9), run_id=2),
        dict(place_id=4, player_count=2000, ts=ts(15, 12), run_id=4),
        dict(place_id=4, player_count=9000, ts=ts(16, 0), run_id=5),
        dict(place_id=4, player_count=1900, ts=ts(16, 9), run_id=2),
        dict(place_id=5, player_count=800, ts=ts(15, 1), run_id=6),
        dict(place_id=5, player_count=600, ts=ts(15, 23), run_id=7),
    ]
    snaps = snapshot_rows(spark, rows)
    as_of = dt.datetime(2026, 5, 16, 9, 5, tzinfo=dt.timezone.utc)
    daily = {r["place_id"]: r["growth"] for r in movers.top_movers(snaps, as_of, 24).collect()}
    exact = {r["place_id"]: r["growth"] for r in movers.top_movers(snaps, as_of, 24, cutoff="exact").collect()}
    weekly = {r["place_id"]: r["growth"] for r in movers.top_movers(snaps, as_of, 168).collect()}
    assert daily == {1: 50.0, 4: -5.0, 5: -25.0}
    assert exact == {4: -5.0}
    assert weekly == {1: 50.0, 3: 100.0, 4: -5.0, 5: -25.0}


@pytest.mark.parametrize("growth,band", [
    (50, "\U0001F680"), (49.9, "\U0001F525"), (20, "\U0001F525"), (19.9, "\U0001F4C8"),
    (5, "\U0001F4C8"), (4.9, "➡️"), (-5, "➡️"), (-5.1, "\U0001F4C9")])
def test_trend_band(spark, growth, band):
    from pyspark.sql import functions as F
    from trendlens.functions.text import trend_band
    got = spark.range(1).select(trend_band(F.lit(float(growth))).alias("b")).first()["b"]
    assert got == band
