"""Audits and maintenance of the snapshot store.

The store is append-only; these jobs find repeated samples, compact the store
without them, summarise runs, and flag identity problems (places sharing a
universe, places whose universe changed, games tracked in several categories,
games whose current name no longer matches their category's rule).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.match import matches_any
from trendlens.functions.timeutil import EPOCH, hours_between, to_utc_datetime, ts_literal, utc_day
from trendlens.operators.series import SERIES_KEY, distinct_samples, latest_rows, series_tail
from trendlens.plans.movers import latest_ts, period_bounds
from trendlens.session import work_dir
from trendlens.sources.rules import rules_fit_broadcast, rules_table
from trendlens.sources.schemas import GAME_SNAPSHOTS, SNAPSHOT_COLUMNS
from trendlens.sources.tables import publish, published, read_rules, read_snapshots

KEY = list(SERIES_KEY)


def snapshot_duplicates(snapshots: DataFrame) -> DataFrame:
    """(category, place_id, ts) recorded in more than one row, with the number of distinct rows.

    Keys are counted first on key columns only (map-side combine); full rows
    are read back only for the repeated keys.
    """
    k = [*KEY, "ts"]
    repeated = (snapshots.groupBy(*k).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") >= 2))
    full = snapshots.join(repeated.select(*k), k, "left_semi")
    distinct = full.groupBy(*k).agg(F.count_distinct(F.struct(*SNAPSHOT_COLUMNS)).alias("distinct_rows"))
    return repeated.join(distinct, k, "inner").select(*k, "rows", "distinct_rows")


def compact_rows(snapshots: DataFrame) -> DataFrame:
    """The distinct rows of the store over all columns, unchanged."""
    return snapshots.select(*SNAPSHOT_COLUMNS).dropDuplicates()


def compact_snapshot_store(snapshots: DataFrame, path: str) -> str:
    """Rewrite the store without repeated rows, partitioned by category and UTC day.

    The new store is written to a fresh folder under ``path``; ``path/_current``
    is pointed at it only after the write completed, so readers switch from the
    old store to the complete new one at once.  Rerunning on the output gives
    the same rows.  Returns the new store folder.
    """
    spark = snapshots.sparkSession
    version = uuid.uuid4().hex
    target = f"{path.rstrip('/')}/v-{version}"
    rows = compact_rows(snapshots).withColumn("day", utc_day(F.col("ts")))
    # Range partitioning keeps each task on a contiguous (category, day) range:
    # a large day is split over several tasks and small days share one, so the
    # store gets few files per partition without sending a hot day to one task.
    (rows.repartitionByRange("category", "day", "place_id", "run_id")
     .sortWithinPartitions("category", "day", "place_id", "ts")
     .write.mode("errorifexists").partitionBy("category", "day").parquet(target))
    publish(spark, path, {"store": target})
    return target


def read_compacted_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the current compacted store; an absent store is an empty table with the declared schema."""
    entry = published(spark, path)
    if entry is None:
        return spark.createDataFrame([], GAME_SNAPSHOTS)
    target = entry["store"]
    return spark.read.schema(GAME_SNAPSHOTS).parquet(target).select(*SNAPSHOT_COLUMNS)


KEPT_SAMPLES = 60
KEPT_HOURS = 168


def thinned_rows(snapshots: DataFrame, as_of) -> DataFrame:
    """The rows that dashboard and reports still need, and one per series and day of the others.

    Every series keeps its newest 60 samples and those of the report week before ``as_of``.  Of an older day it
    keeps the sample with the most players; of equal ones the earliest, then that of the smallest run.
    """
    rows = distinct_samples(snapshots.select(*SNAPSHOT_COLUMNS))
    week, _ = period_bounds(as_of, KEPT_HOURS)
    # one row per series: where its newest samples begin
    tail = series_tail(snapshots.select(*KEY, "ts", "run_id"), KEPT_SAMPLES).groupBy(*KEY).agg(F.min(F.struct("ts", "run_id")).alias("begin"))
    recent = (F.struct("ts", "run_id") >= F.col("begin")) | (F.col("ts") >= ts_literal(week))
    judged = rows.join(tail, KEY).withColumn("recent", recent)
    rest = [c for c in SNAPSHOT_COLUMNS if c not in (*KEY, "ts", "run_id", "player_count")]
    peak = F.min(F.struct((-F.col("player_count")).alias("less"), "ts", "run_id", "player_count", *rest)).alias("row")
    daily = judged.filter("not recent").groupBy(*KEY, utc_day(F.col("ts")).alias("day")).agg(peak)
    return judged.filter("recent").select(*SNAPSHOT_COLUMNS).unionByName(daily.select(*KEY, "row.*").drop("less"))


def thin_snapshot_store(snapshots: DataFrame, path: str, as_of) -> str:
    """Rewrite the store with ``thinned_rows`` and make it the current one at ``path`` once it is complete.

    Read it with ``read_compacted_store``.  Thinning it again with the same ``as_of`` changes nothing.
    """
    target = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
    (thinned_rows(snapshots, as_of).hint("rebalance", "category").sortWithinPartitions("category", "place_id", "ts")
     .write.mode("errorifexists").parquet(target))
    publish(snapshots.sparkSession, path, {"store": target})
    return target


def run_summary(snapshots: DataFrame) -> DataFrame:
    """Per stored run: start, rows, categories, games, rows without universe or details, players."""
    rows = (snapshots.groupBy("category", "place_id", "run_id")
            .agg(F.first("ts").alias("ts"), F.first("universe_id").alias("universe_id"),
                 F.first("visits").alias("visits"), F.first("player_count").alias("player_count")))
    return rows.groupBy("run_id").agg(
        F.min("ts").alias("ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("place_id").alias("games"),
        F.count_if(F.col("universe_id").isNull()).alias("unresolved"),
        F.count_if(F.col("visits").isNull()).alias("no_details"),
        F.sum("player_count").alias("total_players"))


def store_freshness(snapshots: DataFrame, rules: DataFrame, as_of=None,
                    max_minutes: float = 24 * 60) -> DataFrame:
    """Per configured category: its newest stored run and how far it trails the report time.

    ``as_of`` defaults to the newest sample in the whole store, so a category
    whose collection stopped while others went on shows a growing lag.
    ``late`` is true when the lag exceeds ``max_minutes`` or the category has no
    rows at all, so a failed collection is noticed before a report goes out.
    """
    per = snapshots.groupBy("category").agg(F.max("ts").alias("newest_ts"),
                                            F.count_distinct("run_id").alias("runs"))
    # one row per stored category, so the store-wide newest time is a tiny global window
    end = F.max("newest_ts").over(Window.partitionBy()) if as_of is None else ts_literal(to_utc_datetime(as_of))
    out = rules.select("category", "label").join(per.withColumn("as_of", end), "category", "left")
    lag_minutes = hours_between(F.col("as_of"), F.col("newest_ts")) * 60.0
    return out.select("category", "label", "newest_ts",
                      F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
                      lag_minutes.alias("minutes_behind"),
                      F.coalesce(lag_minutes > max_minutes, F.lit(True)).alias("late"))


def universe_overcount(snapshots: DataFrame) -> DataFrame:
    """Per category, run and universe stored under several places: how much is counted twice.

    Places that share a universe each store that universe's figures, so summing
    a category's players counts the universe once per place.  ``overcount`` is
    the players beyond the universe's largest single row, the amount by which
    the run's category total overstates distinct players.  Repeated rows are
    collapsed first; the grouping is by (category, run, universe), which a run
    bounds by its cap.
    """
    rows = (snapshots.filter(F.col("universe_id").isNotNull())
            .groupBy("category", "run_id", "place_id")
            .agg(F.first("universe_id").alias("universe_id"), F.first("player_count").alias("player_count")))
    per = rows.groupBy("category", "run_id", "universe_id").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("player_count").alias("counted_players"),
        F.max("player_count").alias("max_players"))
    return (per.filter(F.col("places") >= 2)
            .select("category", "run_id", "universe_id", "places", "counted_players",
                    (F.col("counted_players") - F.col("max_players")).alias("overcount")))


def _multi(snapshots: DataFrame, key: str, value: str, n_name: str, list_name: str) -> DataFrame:
    pairs = snapshots.filter(F.col(value).isNotNull() & F.col(key).isNotNull()).select(key, value).distinct()
    return (pairs.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(n_name),
                                   F.array_sort(F.collect_list(value)).alias(list_name))
            .filter(F.col(n_name) >= 2))


def universe_sharing(snapshots: DataFrame) -> DataFrame:
    """Universes that several stored places resolve to."""
    return _multi(snapshots.filter(F.col("universe_id").isNotNull()), "universe_id", "place_id",
                  "n_places", "place_ids")


def universe_conflicts(snapshots: DataFrame) -> DataFrame:
    """Places stored with more than one universe id over time."""
    return _multi(snapshots, "place_id", "universe_id", "n_universes", "universe_ids")


def category_overlap(snapshots: DataFrame) -> DataFrame:
    """Games tracked in at least two categories, with the sorted category list."""
    return _multi(snapshots, "place_id", "category", "n_categories", "categories")


def rule_drift(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Games whose newest name no longer matches any keyword of their category's rule."""
    newest = latest_rows(snapshots, KEY, ["name"])
    table = rules_table(rules).select("category", "keywords")
    if rules_fit_broadcast(rules):
        table = F.broadcast(table)
    return (newest.join(table, "category", "inner")
            .filter(~matches_any(F.col("name"), F.col("keywords")))
            .select(*KEY, "name", "ts"))


# ---------------------------------------------------------------- jobs

def snapshot_duplicates_job(spark, tables_dir):
    return snapshot_duplicates(read_snapshots(spark, tables_dir))


def compact_snapshot_store_job(spark, tables_dir):
    """Compact into a fresh folder and read the compacted store back."""
    path = work_dir(spark, "compact")
    compact_snapshot_store(read_snapshots(spark, tables_dir), path)
    return read_compacted_store(spark, path)


def thin_old_samples_job(spark, tables_dir):
    """Thin the store as of its newest sample and read it back."""
    path, snaps = work_dir(spark, "thin"), read_snapshots(spark, tables_dir)
    thin_snapshot_store(snaps, path, latest_ts(snaps) or EPOCH)
    return read_compacted_store(spark, path)


def run_summary_job(spark, tables_dir):
    return run_summary(read_snapshots(spark, tables_dir))


def universe_sharing_job(spark, tables_dir):
    return universe_sharing(read_snapshots(spark, tables_dir))


def universe_conflicts_job(spark, tables_dir):
    return universe_conflicts(read_snapshots(spark, tables_dir))


def category_overlap_job(spark, tables_dir):
    return category_overlap(read_snapshots(spark, tables_dir))


def rule_drift_job(spark, tables_dir):
    return rule_drift(read_snapshots(spark, tables_dir), read_rules(spark, tables_dir))


def store_freshness_job(spark, tables_dir):
    return store_freshness(read_snapshots(spark, tables_dir), read_rules(spark, tables_dir))


def universe_overcount_job(spark, tables_dir):
    return universe_overcount(read_snapshots(spark, tables_dir))
