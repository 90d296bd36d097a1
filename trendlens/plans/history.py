"""Analyses over whole snapshot histories: renames, gaps, streaks, daily series,
rank movement, churn, cohorts, breakouts and comparisons.

Sequential questions (what was the previous sample?) use ``with_prior``, which
works per (series, time bucket of a day or less), so no single task sees a whole
hot series.
Counting questions first collapse repeated rows with a shuffle keyed on the run
as well, then aggregate with map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.numeric import mover_growth, pct
from trendlens.functions.timeutil import (EPOCH, MICROS_PER_DAY, hours_between,
                                          to_utc_datetime, ts_literal, utc_day, utc_hour, utc_week_start)
from trendlens.operators.ranking import top_k
from trendlens.operators.series import SERIES_KEY, bucket_width, latest_rows, series_tail, with_prior
from trendlens.plans.movers import MIN_BASELINE, latest_ts
from trendlens.sources.tables import read_snapshots

KEY = list(SERIES_KEY)


def _dedupe(snapshots: DataFrame, cols) -> DataFrame:
    """Collapse repeated rows keeping ``cols`` (repeats are equal in category, place_id, run_id)."""
    return (snapshots.groupBy("category", "place_id", "run_id")
            .agg(*[F.first(c).alias(c) for c in cols]))


def name_changes(snapshots: DataFrame) -> DataFrame:
    """Every rename between consecutive samples of a series (exact comparison)."""
    x = with_prior(snapshots.select(*KEY, "ts", "run_id", "name"), ["name"])
    return (x.filter(F.col("prior").isNotNull() & (F.col("prior.name") != F.col("name")))
            .select(*KEY, "ts", F.col("prior.name").alias("old_name"), F.col("name").alias("new_name")))


def series_gaps(snapshots: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Consecutive samples of a series more than ``gap_hours`` apart."""
    x = with_prior(snapshots.select(*KEY, "ts", "run_id"), [])
    hours = hours_between(F.col("ts"), F.col("prior.ts"))
    return (x.filter(F.col("prior").isNotNull()).withColumn("hours", hours)
            .filter(F.col("hours") > gap_hours)
            .select(*KEY, F.col("prior.ts").alias("gap_start"), F.col("ts").alias("gap_end"), "hours"))


def growth_streaks(snapshots: DataFrame) -> DataFrame:
    """Per series the number of consecutive rising steps ending at the newest sample.

    A *break* is a sample not above its predecessor (the first sample is one).
    The streak is the number of samples after the last break; it is counted per
    (series, time bucket) and summed over the buckets after the last break, so
    the work of a hot series is spread over its buckets.
    """
    x = with_prior(snapshots.select(*KEY, "ts", "run_id", "player_count"), ["player_count"], keep_bucket=True)
    x = (x.withColumn("_brk", F.col("prior").isNull() | (F.col("player_count") <= F.col("prior.player_count")))
         .withColumn("_k", F.struct("ts", "run_id")))
    w = Window.partitionBy(*KEY, "_bucket")
    x = x.withColumn("_last_brk", F.max(F.when(F.col("_brk"), F.col("_k"))).over(w))
    per_day = x.groupBy(*KEY, "_bucket").agg(
        F.max(F.col("_brk").cast("int")).alias("has_brk"),
        F.max("_last_brk").alias("last_brk"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_last_brk").isNull() | (F.col("_k") > F.col("_last_brk"))).alias("after"),
        F.max(F.struct("ts", "run_id", "player_count")).alias("newest"))
    sw = Window.partitionBy(*KEY)
    per_day = per_day.withColumn("_b", F.max(F.when(F.col("has_brk") == 1, F.col("_bucket"))).over(sw))
    return per_day.groupBy(*KEY).agg(
        F.sum(F.when(F.col("_bucket") == F.col("_b"), F.col("after"))
               .when(F.col("_bucket") > F.col("_b"), F.col("rows")).otherwise(F.lit(0))).cast("int").alias("streak"),
        F.max(F.when(F.col("_bucket") == F.col("_b"), F.col("last_brk.ts"))).alias("since_ts"),
        F.max("newest").alias("_newest"),
    ).select(*KEY, "streak", "since_ts", F.col("_newest.player_count").alias("players"))


def stale_games(snapshots: DataFrame, as_of, hours: float = 72) -> DataFrame:
    """Series whose newest sample (at or before ``as_of``) is older than ``hours``."""
    as_of = to_utc_datetime(as_of)
    end = ts_literal(as_of)
    newest = latest_rows(snapshots.filter(F.col("ts") <= end), KEY, ["player_count"])
    limit = ts_literal(as_of - dt.timedelta(hours=hours))
    return (newest.filter(F.col("ts") < limit)
            .select(*KEY, F.col("ts").alias("last_ts"), F.col("player_count").alias("last_players"),
                    hours_between(end, F.col("ts")).alias("hours_since")))


def daily_player_series(snapshots: DataFrame) -> DataFrame:
    """One row per series and UTC day: samples, low, high and closing count."""
    rows = _dedupe(snapshots, ["ts", "player_count"])
    return (rows.groupBy(*KEY, utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("player_count").alias("min_players"),
        F.max("player_count").alias("max_players"),
        F.max(F.struct("ts", "run_id", "player_count")).alias("_close"))
        .select(*KEY, "day", "samples", "min_players", "max_players",
                F.col("_close.player_count").alias("close_players")))


def category_daily_activity(snapshots: DataFrame) -> DataFrame:
    """Per category and UTC day: games sampled, runs, samples, peak and mean count."""
    rows = _dedupe(snapshots, ["ts", "player_count"])
    return rows.groupBy("category", utc_day(F.col("ts")).alias("day")).agg(
        F.count_distinct("place_id").alias("games"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("samples"),
        F.max("player_count").alias("max_players"),
        F.avg("player_count").alias("avg_players"))


def hourly_profile(snapshots: DataFrame) -> DataFrame:
    """Per category and UTC hour of day: samples, mean and peak count."""
    rows = _dedupe(snapshots, ["ts", "player_count"])
    return rows.groupBy("category", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("player_count").alias("avg_players"),
        F.max("player_count").alias("max_players"))


def daily_top_games(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Each category's ``top_n`` games per UTC day by that day's peak count."""
    daily = snapshots.groupBy(*KEY, utc_day(F.col("ts")).alias("day")).agg(
        F.max("player_count").alias("max_players"))
    return top_k(daily, ["category", "day"], [F.col("max_players").desc(), F.col("place_id")], top_n).select(
        "category", "day", "rank", "place_id", "max_players")


def _category_runs(rows: DataFrame) -> DataFrame:
    """Per category its runs in order (earliest ts, then run_id) with the previous and next run.

    Runs multiply with collection, so the previous run comes from ``with_prior``
    (split by time bucket) rather than one window over all of a category's runs;
    the next run is the run whose previous run this one is.
    """
    runs = rows.groupBy("category", "run_id").agg(F.min("ts").alias("ts"))
    # the width is sized from the rows directly (one map-side aggregate, no run grouping)
    linked = (with_prior(runs, [], keys=["category"], dedupe=False, bucket_micros=bucket_width(rows))
              .select("category", "run_id", F.col("ts").alias("run_ts"), F.col("prior.run_id").alias("prev_run")))
    following = (linked.filter(F.col("prev_run").isNotNull())
                 .select("category", F.col("prev_run").alias("run_id"), F.col("run_id").alias("next_run")))
    return linked.join(following, ["category", "run_id"], "left")


def rank_changes(snapshots: DataFrame) -> DataFrame:
    """Each game's rank within its category per run, with its rank in the previous run.

    A run stores at most a few hundred games per category, so ranking within
    (category, run) is a bounded window.  Consecutive runs are linked by
    ``_category_runs``.
    """
    rows = _dedupe(snapshots, ["ts", "player_count"])
    w = Window.partitionBy("category", "run_id").orderBy(F.col("player_count").desc(), F.col("place_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w))
    runs = _category_runs(rows).select("category", "run_id", "prev_run")
    prev = ranked.select("category", F.col("run_id").alias("prev_run"), "place_id",
                         F.col("rank").alias("prev_rank"))
    return (ranked.join(runs, ["category", "run_id"], "inner")
            .join(prev, ["category", "prev_run", "place_id"], "left")
            .select("category", "run_id", "place_id", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("delta")))


def rank_volatility(snapshots: DataFrame) -> DataFrame:
    """How far a category's games move in rank from one run to the next, on average over all games in both.

    Columns: category, runs, moves (games held by two consecutive runs) and mean_abs_change (null without moves).
    """
    return rank_changes(snapshots).groupBy("category").agg(
        F.count_distinct("run_id").alias("runs"), F.count("delta").alias("moves"), F.avg(F.abs("delta")).alias("mean_abs_change"))


def weekly_category_digest(snapshots: DataFrame, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Each category's games, mean and peak players and biggest gainer per ISO week (its Monday, UTC).

    A game gains from its first to its last row of the week, under the rules of the movers reports; the smallest
    place_id wins a tie, and without a game that grew the gainer is null.
    """
    sample = ["ts", "player_count", "name"]
    first = F.min(F.struct("ts", (-F.col("run_id")).alias("neg"), "player_count"))
    games = _dedupe(snapshots, sample).groupBy(*KEY, utc_week_start(F.col("ts")).alias("week")).agg(
        F.count("*").alias("n"), F.sum("player_count").alias("players"), F.max("player_count").alias("peak"),
        first.alias("a"), F.max(F.struct("ts", "run_id", "player_count", "name")).alias("b"))
    growth = mover_growth(F.col("b.player_count"), F.col("a.player_count"))
    gained = (F.col("b.ts") > F.col("a.ts")) & (F.col("a.player_count") > min_baseline) & (growth > 0)
    gainer = F.max(F.when(gained, F.struct(growth.alias("growth"), (-F.col("place_id")).alias("neg"), F.col("b.name").alias("name"))))
    return games.groupBy("category", "week").agg(
        F.count("*").alias("games"), (F.sum("players") / F.sum("n")).alias("avg_players"), F.max("peak").alias("peak_players"),
        gainer.alias("g")).select(
        "category", "week", "games", "avg_players", "peak_players", (-F.col("g.neg")).alias("gainer_place_id"),
        F.col("g.name").alias("gainer_name"), F.col("g.growth").alias("gainer_growth"))


def run_churn(snapshots: DataFrame) -> DataFrame:
    """Per category and run: games tracked, entered since the previous run, and left."""
    present = snapshots.select("category", "run_id", "place_id").distinct()
    runs = _category_runs(snapshots)
    tagged = present.join(runs.select("category", "run_id", "prev_run", "next_run"), ["category", "run_id"])
    was = present.select("category", F.col("run_id").alias("prev_run"), "place_id", F.lit(True).alias("_was"))
    stays = present.select("category", F.col("run_id").alias("next_run"), "place_id", F.lit(True).alias("_stays"))
    flagged = (tagged.join(was, ["category", "prev_run", "place_id"], "left")
               .join(stays, ["category", "next_run", "place_id"], "left"))
    per_run = flagged.groupBy("category", "run_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("_was").isNull()).alias("entered"))
    leaving = (flagged.filter(F.col("_stays").isNull() & F.col("next_run").isNotNull())
               .groupBy("category", F.col("next_run").alias("run_id")).agg(F.count(F.lit(1)).alias("left")))
    return (runs.select("category", "run_id", F.col("run_ts").alias("ts"))
            .join(per_run, ["category", "run_id"], "inner")
            .join(leaving, ["category", "run_id"], "left")
            .select("category", "run_id", "ts", "games", "entered",
                    F.coalesce("left", F.lit(0)).cast("long").alias("left")))


def new_game_cohorts(snapshots: DataFrame) -> DataFrame:
    """Games grouped by the ISO week (Monday, UTC) of their first sample; how many grew since."""
    s = F.struct("ts", "run_id", "player_count")
    per = snapshots.groupBy(*KEY).agg(F.min(s).alias("first"), F.max(s).alias("newest"))
    return (per.groupBy("category", utc_week_start(F.col("first.ts")).alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("newest.player_count") > F.col("first.player_count")).alias("grown")))


def emerging_games(snapshots: DataFrame, low: int = 5000, high: int = 10000, days: int = 3) -> DataFrame:
    """Games that rose from under ``low`` to over ``high`` within ``days``: the earliest breakout."""
    # samples of one time are taken together: a low sample must lie at an earlier time
    count = F.col("player_count")
    times = snapshots.groupBy(*KEY, "ts").agg(
        F.max(F.when(count < low, F.struct("run_id", "player_count"))).alias("below"),
        F.min(F.when(count > high, F.struct("run_id", "name", "player_count"))).alias("above"))
    x = with_prior(times.withColumn("run_id", F.lit(0).cast("long")), ["below"],
                   cond=F.col("below").isNotNull(), name="low", dedupe=False)
    window_start = F.unix_micros("ts") - F.lit(days * MICROS_PER_DAY)
    hits = x.filter(F.col("above").isNotNull() & (F.unix_micros("low.ts") >= window_start))
    first = hits.groupBy(*KEY).agg(F.min(F.struct("ts", "above", "low")).alias("b"))
    return first.select(*KEY, F.col("b.above.name").alias("name"), F.col("b.low.ts").alias("low_ts"),
                        F.col("b.low.below.player_count").alias("low_players"),
                        F.col("b.ts").alias("breakout_ts"), F.col("b.above.player_count").alias("breakout_players"))


def compare_to_reference_game(snapshots: DataFrame, category: str, ref_place_id: int) -> DataFrame:
    """Every game of ``category`` against a reference game at the same age (whole days since first sample)."""
    cat = snapshots.filter(F.col("category") == category)
    first = cat.groupBy("place_id").agg(F.min("ts").alias("first_ts"))
    age = ((F.unix_micros("ts") - F.unix_micros("first_ts")) / F.lit(MICROS_PER_DAY)).cast("long")
    daily = (cat.join(first, "place_id").groupBy("place_id", age.cast("int").alias("age_day"))
             .agg(F.max("player_count").alias("players")))
    ref = daily.filter(F.col("place_id") == ref_place_id).select("age_day", F.col("players").alias("ref_players"))
    others = daily.filter(F.col("place_id") != ref_place_id)
    return (others.join(ref, "age_day", "inner")
            .select("place_id", "age_day", "players", "ref_players",
                    F.when(F.col("ref_players") > 0,
                           F.col("players").cast("double") / F.col("ref_players").cast("double")).alias("ratio")))


def engagement_correlation(snapshots: DataFrame) -> DataFrame:
    """Per category, Pearson correlation of current players with visits and with favorites."""
    newest = latest_rows(snapshots, KEY, ["player_count", "visits", "favorites"])
    kept = newest.filter((F.col("visits") > 0) & F.col("favorites").isNotNull())
    agg = kept.groupBy("category").agg(
        F.count(F.lit(1)).alias("games"),
        F.corr("player_count", "visits").alias("_cv"), F.corr("player_count", "favorites").alias("_cf"),
        F.var_pop("player_count").alias("_vp"), F.var_pop("visits").alias("_vv"),
        F.var_pop("favorites").alias("_vf"))

    def bounded(c, v):
        ok = (F.col("games") >= 2) & (F.col("_vp") > 0) & (F.col(v) > 0) & ~F.isnan(F.col(c))
        return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(c))))
    return agg.select("category", "games", bounded("_cv", "_vv").alias("corr_visits"),
                      bounded("_cf", "_vf").alias("corr_favorites"))


def approx_distinct_games_daily(snapshots: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct games per category and UTC day (HyperLogLog++, repeats cannot change it)."""
    return snapshots.groupBy("category", utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("place_id", rsd).alias("games_approx"))


def growth_quantiles_approx(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category the approximate 10th, 50th and 90th percentile of current sample growth."""
    tail = series_tail(snapshots.select(*KEY, "ts", "run_id", "player_count"), 2)
    pair = tail.groupBy(*KEY).agg(F.max(F.when(F.col("age") == 1, F.col("player_count"))).alias("cur"),
                                  F.max(F.when(F.col("age") == 2, F.col("player_count"))).alias("prev"))
    growth = pair.select("category", pct(F.col("cur"), F.col("prev")).alias("g")).filter(F.col("g").isNotNull())
    q = F.percentile_approx("g", [0.1, 0.5, 0.9], accuracy)
    return (growth.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


# ---------------------------------------------------------------- jobs

def _snaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshots(spark, tables_dir)


def name_changes_job(spark, tables_dir):
    return name_changes(_snaps(spark, tables_dir))


def series_gaps_job(spark, tables_dir):
    return series_gaps(_snaps(spark, tables_dir))


def growth_streaks_job(spark, tables_dir):
    return growth_streaks(_snaps(spark, tables_dir))


def stale_games_job(spark, tables_dir):
    """Stale as of the newest stored sample."""
    snaps = _snaps(spark, tables_dir)
    as_of = latest_ts(snaps) or EPOCH
    return stale_games(snaps, as_of)


def daily_player_series_job(spark, tables_dir):
    return daily_player_series(_snaps(spark, tables_dir))


def category_daily_activity_job(spark, tables_dir):
    return category_daily_activity(_snaps(spark, tables_dir))


def hourly_profile_job(spark, tables_dir):
    return hourly_profile(_snaps(spark, tables_dir))


def daily_top_games_job(spark, tables_dir):
    return daily_top_games(_snaps(spark, tables_dir))


def rank_changes_job(spark, tables_dir):
    return rank_changes(_snaps(spark, tables_dir))


def rank_volatility_job(spark, tables_dir):
    return rank_volatility(_snaps(spark, tables_dir))


def weekly_category_digest_job(spark, tables_dir):
    return weekly_category_digest(_snaps(spark, tables_dir))


def run_churn_job(spark, tables_dir):
    return run_churn(_snaps(spark, tables_dir))


def new_game_cohorts_job(spark, tables_dir):
    return new_game_cohorts(_snaps(spark, tables_dir))


def emerging_games_job(spark, tables_dir):
    return emerging_games(_snaps(spark, tables_dir))


def reference_game(snapshots: DataFrame) -> tuple[str, int] | None:
    """A default reference: the most sampled game of the category with the most rows."""
    row = (snapshots.groupBy("category", "place_id").agg(F.count_distinct("run_id").alias("n"))
           .groupBy("category").agg(F.sum("n").alias("rows"), F.max(F.struct("n", (-F.col("place_id")).alias("neg"))).alias("top"))
           .orderBy(F.col("rows").desc(), F.col("category")).first())
    if row is None:
        return None
    return row["category"], -int(row["top"]["neg"])


def compare_to_reference_game_job(spark, tables_dir):
    snaps = _snaps(spark, tables_dir)
    ref = reference_game(snaps) or ("", -1)
    return compare_to_reference_game(snaps, ref[0], ref[1])


def engagement_correlation_job(spark, tables_dir):
    return engagement_correlation(_snaps(spark, tables_dir))


def approx_distinct_games_daily_job(spark, tables_dir):
    return approx_distinct_games_daily(_snaps(spark, tables_dir))


def growth_quantiles_approx_job(spark, tables_dir):
    return growth_quantiles_approx(_snaps(spark, tables_dir))


def viral_share(snapshots: DataFrame) -> DataFrame:
    """Per category and stored run: how much of the run's total count its biggest game holds.

    A share near 1 means the category is effectively one game, so category-level
    figures mostly describe that game.  Ties for the biggest game go to the
    lowest place_id.
    """
    rows = _dedupe(snapshots, ["ts", "player_count"])
    per = rows.groupBy("category", "run_id").agg(
        F.min("ts").alias("ts"),
        F.count(F.lit(1)).alias("games"),
        F.sum("player_count").alias("total_players"),
        F.max(F.struct("player_count", (-F.col("place_id")).alias("neg"))).alias("_top"))
    return per.select(
        "category", "run_id", "ts", "games", "total_players",
        (-F.col("_top.neg")).alias("top_place_id"), F.col("_top.player_count").alias("top_players"),
        F.when(F.col("total_players") > 0,
               F.col("_top.player_count").cast("double") / F.col("total_players").cast("double")).alias("top_share"))


def viral_share_job(spark, tables_dir):
    return viral_share(_snaps(spark, tables_dir))


def category_momentum(snapshots: DataFrame) -> DataFrame:
    """Per category and UTC day: whether the category's games rose or fell that day.

    A *step* is a sample against the previous sample of its series (repeats
    removed); it counts on the UTC day it ends.  ``mean_growth`` is the mean of
    the steps' growth in percent (each rounded as on the dashboard), so a genre
    rising as a whole shows a positive mean even when its biggest game is flat.
    Previous samples come from ``with_prior``, which splits a hot series by time.
    """
    x = with_prior(snapshots.select(*KEY, "ts", "run_id", "player_count"), ["player_count"])
    now, before = F.col("player_count"), F.col("prior.player_count")
    steps = x.filter(F.col("prior").isNotNull()).select(
        "category", utc_day(F.col("ts")).alias("day"), "place_id",
        F.round(pct(now, before) * 100).cast("long").alias("cents"),
        (now > before).alias("up"), (now < before).alias("down"))
    # rounded growths are whole hundredths: summing them as integers keeps the mean
    # independent of the order in which partial sums are combined
    per = steps.groupBy("category", "day").agg(
        F.count_distinct("place_id").alias("games"),
        F.count(F.lit(1)).alias("steps"),
        F.count_if("up").alias("rising"),
        F.count_if("down").alias("falling"),
        F.sum("cents").alias("cents"))
    return per.select("category", "day", "games", "steps", "rising", "falling",
                      (F.col("cents") / (F.col("steps") * 100.0)).alias("mean_growth"))


def category_momentum_job(spark, tables_dir):
    return category_momentum(_snaps(spark, tables_dir))


def reentry_games(snapshots: DataFrame, gap_hours: float = 168) -> DataFrame:
    """Series that went unsampled for more than ``gap_hours`` and then came back.

    One row per such gap: when the game left and returned, the counts at both
    ends, and how many samples the series has before and after the gap.
    ``gap_hours`` must be at least 24, so the sample that opens a gap is the
    last of its UTC day and the samples before it are a running count of
    per-day sample counts (one row per series and day, not per sample).
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")
    x = with_prior(snapshots.select(*KEY, "ts", "run_id", "player_count"), ["player_count"])
    hours = hours_between(F.col("ts"), F.col("prior.ts"))
    gaps = (x.filter(F.col("prior").isNotNull()).withColumn("gap_hours", hours)
            .filter(F.col("gap_hours") > gap_hours)
            .select(*KEY, utc_day(F.col("prior.ts")).alias("day"),
                    F.col("prior.ts").alias("left_ts"), F.col("ts").alias("back_ts"), "gap_hours",
                    F.col("prior.player_count").alias("players_before"),
                    F.col("player_count").alias("players_after")))
    per_day = (snapshots.select(*KEY, "run_id", utc_day(F.col("ts")).alias("day")).distinct()
               .groupBy(*KEY, "day").agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*KEY)
    counts = per_day.select(*KEY, "day", F.sum("c").over(running).alias("upto"),
                            F.sum("c").over(whole).alias("total"))
    return (gaps.join(counts, [*KEY, "day"], "inner")
            .select(*KEY, "left_ts", "back_ts", "gap_hours", "players_before", "players_after",
                    F.col("upto").alias("samples_before"),
                    (F.col("total") - F.col("upto")).alias("samples_after")))


def reentry_games_job(spark, tables_dir):
    return reentry_games(_snaps(spark, tables_dir))
