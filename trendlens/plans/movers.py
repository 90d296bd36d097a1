"""Top-mover plans: period endpoints, ranked movers and rendered chat reports.

A report period ends at ``as_of`` and, by default, starts at the UTC midnight of
the day containing ``as_of - hours`` (``cutoff='day'``): a daily report sent just
after a collection then still compares against yesterday's sample.
``cutoff='exact'`` starts the period exactly ``hours`` earlier.  Rows after
``as_of`` are ignored, so a report can be replayed for any past moment.

Plan shape: the period filter is a literal time range pushed to the Parquet
scan; endpoints are min/max-of-struct aggregates (map-side combine, repeats
absorbed); the per-category top-k is a rank limit applied before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.numeric import mover_growth
from trendlens.functions.text import (DAILY_SPAN, DEFAULT_UNIT, NO_MOVERS_NOTICE,
                                      REPORT_ICON, WEEKLY_SPAN, mover_entry, report_title,
                                      safe_name, trend_band)
from trendlens.functions.timeutil import EPOCH, MICROS_PER_DAY, from_micros, to_utc_datetime, ts_literal, utc_day_number
from trendlens.operators.ranking import top_k
from trendlens.operators.series import SERIES_KEY
from trendlens.session import work_dir
from trendlens.sources.runs import append_runs, read_runs
from trendlens.sources.tables import read_rules, read_snapshots

KEY = list(SERIES_KEY)
MIN_BASELINE = 500
ALERT_GROWTH = 50.0


def latest_ts(snapshots: DataFrame) -> dt.datetime | None:
    """The newest stored sample time (a one-row aggregate), used as the default report time."""
    micros = snapshots.agg(F.max(F.unix_micros("ts"))).first()[0]
    return None if micros is None else from_micros(micros)


def period_bounds(as_of, hours: int, cutoff: str = "day") -> tuple[dt.datetime, dt.datetime]:
    """(start, end) of a report period as UTC datetimes."""
    end = to_utc_datetime(as_of)
    start = end - dt.timedelta(hours=hours)
    if cutoff == "day":
        start = start.replace(hour=0, minute=0, second=0, microsecond=0)
    elif cutoff != "exact":
        raise ValueError(f"cutoff must be 'day' or 'exact', not {cutoff!r}")
    return start, end


def period_endpoints(snapshots: DataFrame, as_of, hours: int = 24, cutoff: str = "day",
                     with_samples: bool = True) -> DataFrame:
    """First and last sample of every series within [cutoff, as_of].

    Columns: category, place_id, first_ts, old, last_ts, current, name (at last_ts),
    and ``samples`` (distinct ts in the period) when ``with_samples``.  At equal ts the
    row with the greatest run_id is used.
    """
    start, end = period_bounds(as_of, hours, cutoff)
    inside = snapshots.filter((F.col("ts") >= ts_literal(start)) & (F.col("ts") <= ts_literal(end)))
    sample = F.struct("run_id", "player_count", "name")
    if with_samples:
        per_ts = inside.groupBy(*KEY, "ts").agg(F.max(sample).alias("s"))
        agg = per_ts.groupBy(*KEY).agg(
            F.min(F.struct("ts", "s")).alias("_first"),
            F.max(F.struct("ts", "s")).alias("_last"),
            F.count(F.lit(1)).alias("samples"))
        extra = [F.col("samples")]
    else:
        # Earliest sample: at equal ts the greatest run_id, hence the negated run id.
        agg = inside.groupBy(*KEY).agg(
            F.min(F.struct("ts", (-F.col("run_id")).alias("neg"), F.struct(
                "run_id", "player_count", "name").alias("s"))).alias("_first"),
            F.max(F.struct("ts", sample.alias("s"))).alias("_last"))
        extra = []
    return agg.select(
        *KEY,
        F.col("_first.ts").alias("first_ts"), F.col("_first.s.player_count").alias("old"),
        F.col("_last.ts").alias("last_ts"), F.col("_last.s.player_count").alias("current"),
        F.col("_last.s.name").alias("name"), *extra)


def eligible_movers(snapshots: DataFrame, as_of, hours: int = 24, cutoff: str = "day",
                    min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Series with two distinct times in the period and a first count above ``min_baseline``.

    A low first sample excludes the game; no later sample is tried.
    """
    ends = period_endpoints(snapshots, as_of, hours, cutoff, with_samples=False)
    return (ends.filter((F.col("last_ts") > F.col("first_ts")) & (F.col("old") > min_baseline))
            .withColumn("growth", mover_growth(F.col("current"), F.col("old"))))


MOVER_COLUMNS = ["category", "rank", "place_id", "name", "current", "old", "growth",
                 "first_ts", "last_ts"]


def top_movers(snapshots: DataFrame, as_of, hours: int = 24, top_n: int = 10,
               cutoff: str = "day", min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Per category the ``top_n`` eligible games by growth (descending, then place_id).

    Growth is signed, so decliners appear when a category has few risers.
    """
    movers = eligible_movers(snapshots, as_of, hours, cutoff, min_baseline)
    ranked = top_k(movers, ["category"], [F.col("growth").desc(), F.col("place_id")], top_n)
    return ranked.select(*MOVER_COLUMNS)


def mover_entries(movers: DataFrame, unit: str = DEFAULT_UNIT, keys=("category",)) -> DataFrame:
    """The chat entry of every mover: band symbol, cleaned bold name, grouped count, signed growth.
    ``keys`` name the report that a mover is in."""
    band = trend_band(F.col("growth"))
    cleaned = safe_name(F.col("name"))
    staged = movers.select(*keys, "rank", "place_id", "current", "growth",
                           band.alias("band"), cleaned.alias("safe_name"))
    return staged.select(*keys, "rank", "place_id", "band", "safe_name",
                         mover_entry(F.col("band"), F.col("safe_name"), F.col("current"),
                                     F.col("growth"), unit).alias("entry"))


def mover_report(entries: DataFrame, rules: DataFrame, span: str = DAILY_SPAN,
                 notice: str = NO_MOVERS_NOTICE, keys=("category",)) -> DataFrame:
    """One message per configured category: title, blank line, entries in rank order.

    A category without movers (or without any snapshot) gets the title and the notice.
    ``rules`` has one row per report, which ``keys`` tell apart.  ``place_ids`` are the movers in rank order.
    """
    per = entries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("movers"),
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "place_id"))), lambda s: s["place_id"]).alias("place_ids"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "entry"))),
                                 lambda s: s["entry"]), "\n").alias("body"))
    title = report_title(F.col("label"), span)
    message = (F.when(F.col("movers") > 0,
                      F.concat(F.lit(REPORT_ICON + " *"), title, F.lit("*\n\n"), F.col("body")))
                .otherwise(F.concat(F.lit("*"), title, F.lit("*\n\n" + notice))))
    return (rules.select(*keys, "label").join(per, list(keys), "left")
            .select(*keys, F.coalesce("movers", F.lit(0)).cast("long").alias("movers"),
                    F.coalesce("place_ids", F.array().cast("array<bigint>")).alias("place_ids"), message.alias("message")))


OUTBOX_KEYS = ("category", "period", "report_ts")
OUTBOX_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("report_ts", T.TimestampType()), T.StructField("movers", T.LongType()),
    T.StructField("place_ids", T.ArrayType(T.LongType())), T.StructField("message", T.StringType())])


def write_reports(reports: DataFrame, path: str) -> None:
    """Put rendered messages into the outbox at ``path`` for delivery.

    There is one message per category, period and report time: a job that is retried replaces its
    own.  Read them with ``read_reports``.
    """
    append_runs(reports.select(*OUTBOX_SCHEMA.names), path, OUTBOX_KEYS)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The messages of an outbox; none before the first report."""
    return read_runs(spark, path, OUTBOX_SCHEMA, OUTBOX_KEYS)


_SUNDAY = 3        # days since 1970 modulo 7


def past_reports(snapshots: DataFrame, rules: DataFrame, top_n: int = 10, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """The reports that were due over the whole stored history: daily ones at the end of every UTC date between the
    oldest and the newest sample, weekly ones at the end of every Sunday.

    Each equals the report of its period as of that time.  Samples are first reduced to the first and the
    last of each game and date.  A date lies in two daily periods and in one or two weekly ones, so all reports come from
    one pass over the history.
    """
    day = utc_day_number(F.col("ts")).alias("day")
    sample = F.struct("run_id", "player_count", "name").alias("s")
    ends = snapshots.groupBy(*KEY, day).agg(
        F.min(F.struct("ts", -F.col("run_id"), sample)).alias("first"), F.max(F.struct("ts", sample)).alias("last"))
    span = snapshots.agg(F.min(day).alias("oldest"), F.max(day).alias("newest")).filter("oldest is not null")
    dates = span.select(F.explode(F.sequence("oldest", "newest")).alias("report_day"))
    sunday = F.col("day") + F.pmod(_SUNDAY - F.col("day"), F.lit(7))
    reports = []
    for period, text, due, periods in (
            ("daily", DAILY_SPAN, dates, F.array(F.col("day"), F.col("day") + 1)),
            ("weekly", WEEKLY_SPAN, dates.filter(F.pmod("report_day", F.lit(7)) == _SUNDAY),
             F.when(sunday == F.col("day"), F.array(sunday, sunday + 7)).otherwise(F.array(sunday)))):
        per = ends.select(*KEY, "first", "last", F.explode(periods).alias("report_day")).groupBy(*KEY, "report_day").agg(
            F.min("first").alias("first"), F.max("last").alias("last"))
        old, current = F.col("first.s.player_count"), F.col("last.s.player_count")
        movers = per.filter((F.col("last.ts") > F.col("first.ts")) & (old > min_baseline)).select(
            *KEY, "report_day", F.col("last.s.name").alias("name"), current.alias("current"), mover_growth(current, old).alias("growth"))
        keys = ["category", "report_day"]
        ranked = top_k(movers, keys, [F.col("growth").desc(), F.col("place_id")], top_n)
        reports.append(mover_report(mover_entries(ranked, keys=keys), rules.crossJoin(due), text, keys=keys).withColumns({
            "period": F.lit(period), "report_ts": F.timestamp_micros((F.col("report_day").cast("long") + 1) * MICROS_PER_DAY - 1)}))
    return reports[0].union(reports[1]).select(*OUTBOX_SCHEMA.names)


def trend_band_counts(snapshots: DataFrame, as_of, hours: int = 24, cutoff: str = "day") -> DataFrame:
    """Eligible daily movers per (category, band), without the top-n limit."""
    movers = eligible_movers(snapshots, as_of, hours, cutoff)
    return (movers.groupBy("category", trend_band(F.col("growth")).alias("band"))
            .agg(F.count(F.lit(1)).alias("games")))


def growth_alerts(snapshots: DataFrame, as_of, hours: int = 24, cutoff: str = "day",
                  threshold: float = ALERT_GROWTH) -> DataFrame:
    """Every eligible mover whose rounded growth reaches ``threshold`` (no rank limit)."""
    movers = eligible_movers(snapshots, as_of, hours, cutoff)
    return (movers.filter(F.col("growth") >= threshold)
            .select("category", "place_id", "name", "old", "current", "growth", "first_ts", "last_ts"))


# ---------------------------------------------------------------- jobs
# Jobs report as of the newest stored sample, as right after a collection.

def _snaps_and_as_of(spark: SparkSession, tables_dir: str):
    """The snapshots and the newest sample time (the epoch for an empty store, which
    then simply yields no movers)."""
    snaps = read_snapshots(spark, tables_dir)
    return snaps, latest_ts(snaps) or EPOCH


def top_movers_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    return top_movers(snaps, as_of, 24)


def top_movers_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    return top_movers(snaps, as_of, 168)


def top_movers_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    return top_movers(snaps, as_of, 24, cutoff="exact")


def period_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    return period_endpoints(snaps, as_of, 24).select(
        "category", "place_id", "first_ts", "old", "last_ts", "current", "samples")


def mover_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mover_entries(top_movers_daily_job(spark, tables_dir))


def _report_job(spark: SparkSession, tables_dir: str, hours: int, span: str, period: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    reports = mover_report(mover_entries(top_movers(snaps, as_of, hours)),
                           read_rules(spark, tables_dir), span)
    path = work_dir(spark, f"reports-{period}")
    write_reports(reports.withColumns({"period": F.lit(period), "report_ts": ts_literal(as_of)}), path)
    return read_reports(spark, path).select("category", "movers", "message")


def report_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill an outbox with all reports of the stored history and read it back."""
    path = work_dir(spark, "outbox")
    write_reports(past_reports(read_snapshots(spark, tables_dir), read_rules(spark, tables_dir)), path)
    return read_reports(spark, path)


def mover_report_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report_job(spark, tables_dir, 24, DAILY_SPAN, "daily")


def mover_report_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report_job(spark, tables_dir, 168, WEEKLY_SPAN, "weekly")


def trend_band_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    return trend_band_counts(snaps, as_of)


def growth_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, as_of = _snaps_and_as_of(spark, tables_dir)
    return growth_alerts(snaps, as_of)
