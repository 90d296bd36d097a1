"""Incremental refreshes driven by new snapshot rows.

The snapshot table is read as a file stream.  The newest samples of every game are kept as
state, and a batch of new samples is merged into them, so cards, movers and alerts are brought
up to date without reading the history again.  The history is kept too, for what
the newest samples cannot answer:

* a run that arrives again replaces its earlier rows, so games that it no longer holds
  lose that sample, and a sample beyond the newest ones may take its place;
* a late sample can create an alert and change that of the sample after it.

Only the series concerned are then read back, pruned to their key buckets.

Results are versioned tables replaced as a whole after each batch.  Replaying
a batch rewrites its own store partitions, so restarts give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.numeric import pct
from trendlens.functions.timeutil import EPOCH
from trendlens.operators.series import SERIES_KEY, WHOLE_SERIES, bucket_width, latest_rows, series_tail, with_prior
from trendlens.plans.dashboard import HISTORY_SAMPLES, game_cards, write_dashboard
from trendlens.plans.movers import MOVER_COLUMNS, latest_ts, top_movers
from trendlens.sources.schemas import GAME_SNAPSHOTS, SNAPSHOT_COLUMNS
from trendlens.streaming.common import BatchStore, VersionedTable, key_bucket, read_stream, run_stream

KEY = list(SERIES_KEY)
ALERT_BASELINE = 500
ALERT_GROWTH = 50.0
# Samples of one series that a task can sort, as each has few columns here.
SERIES_IN_ONE_TASK = 4_000_000

# Snapshot rows with the number that tells a run's later collection from an earlier one.
REVISED_SNAPSHOTS = T.StructType([*GAME_SNAPSHOTS, T.StructField("revision", T.LongType())])

CARD_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("place_id", T.LongType()),
    T.StructField("universe_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("players", T.LongType()), T.StructField("visits", T.LongType()),
    T.StructField("favorites", T.LongType()), T.StructField("growth_24h", T.DoubleType()),
    T.StructField("growth_7d", T.DoubleType()), T.StructField("acceleration", T.DoubleType()),
    T.StructField("avg_growth_7d", T.DoubleType()), T.StructField("peak_players", T.LongType()),
    T.StructField("peak_ts", T.TimestampType()), T.StructField("pct_from_peak", T.DoubleType()),
    T.StructField("days_tracked", T.IntegerType()), T.StructField("player_visit_ratio", T.DoubleType()),
    T.StructField("history", T.ArrayType(T.StructType([T.StructField("ts", T.TimestampType()),
                                                       T.StructField("players", T.LongType())]))),
    T.StructField("url", T.StringType()),
])

MOVER_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("place_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("current", T.LongType()), T.StructField("old", T.LongType()),
    T.StructField("growth", T.DoubleType()), T.StructField("first_ts", T.TimestampType()),
    T.StructField("last_ts", T.TimestampType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("place_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("players", T.LongType()),
    T.StructField("prev_ts", T.TimestampType()), T.StructField("prev_players", T.LongType()),
    T.StructField("growth", T.DoubleType()),
])


def growth_jumps(snapshots: DataFrame, baseline: int = ALERT_BASELINE,
                 threshold: float = ALERT_GROWTH) -> DataFrame:
    """Samples that jumped by ``threshold`` percent or more over the previous sample of their series."""
    samples = snapshots.select(*KEY, "ts", "run_id", "player_count")
    x = with_prior(samples, ["player_count"], bucket_micros=bucket_width(samples, SERIES_IN_ONE_TASK, WHOLE_SERIES))
    x = x.filter(F.col("prior.player_count") > baseline).withColumn(
        "growth", pct(F.col("player_count"), F.col("prior.player_count")))
    return (x.filter(F.col("growth") >= threshold)
            .select(*KEY, "ts", F.col("player_count").alias("players"), F.col("prior.ts").alias("prev_ts"),
                    F.col("prior.player_count").alias("prev_players"), "growth"))


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, KEY, "left_anti")


class SnapshotRefresh:
    """Maintains cards, daily movers and growth alerts from a stream of snapshot rows.

    ``run_keys`` tell runs apart: what has equal keys is replaced when it arrives again.  Which rows
    are newer is told by their ``revision``, as the ingest store has it.  Rows without one take the number of their
    micro-batch, so a run's files must then land together.
    """

    def __init__(self, spark: SparkSession, out_dir: str, rules: DataFrame | None = None,
                 outputs=("cards", "movers", "alerts"), run_keys=("run_id",)):
        self.spark, self.out, self.rules, self.outputs = spark, out_dir.rstrip("/"), rules, set(outputs)
        self.run_keys = list(run_keys)
        self.store = BatchStore(spark, f"{self.out}/store", REVISED_SNAPSHOTS)
        self.runs = VersionedTable(spark, f"{self.out}/runs")
        self.newest = VersionedTable(spark, f"{self.out}/newest_samples")
        self.cards = VersionedTable(spark, f"{self.out}/cards")
        self.movers = VersionedTable(spark, f"{self.out}/movers_daily")
        self.alerts = VersionedTable(spark, f"{self.out}/alerts")
        self._run_schema = T.StructType([*(GAME_SNAPSHOTS[k] for k in self.run_keys), T.StructField("first", T.LongType()),
                                         T.StructField("revision", T.LongType())])

    def snapshots(self, again: DataFrame | None = None, buckets: list[int] | None = None, batch_id: int | None = None) -> DataFrame:
        """The history as it stands: of a run that arrived again, only its newest rows."""
        again = self._again(self.runs.read(self._run_schema)) if again is None else again
        rows = self.store.read(buckets, batch_id).filter(F.col("place_id").isNotNull()).join(again, self.run_keys, "left")
        return rows.filter(F.col("newest").isNull() | (F.col("revision") == F.col("newest"))).select(*SNAPSHOT_COLUMNS)

    def _again(self, runs: DataFrame) -> DataFrame:
        """The runs that arrived more than once, each with its newest revision."""
        return runs.filter("first < revision").select(*self.run_keys, F.col("revision").alias("newest"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is stored as it came and read back from there, so every step reads only the columns it needs.
        # A run that was collected again without any game comes as a row without a game.
        self.store.append(batch.withColumn("revision", F.coalesce("revision", F.lit(batch_id).cast("long"))), batch_id, once_by=["revision"])
        known = self.runs.read(self._run_schema)
        arrived = self.store.read(batch_id=batch_id).groupBy(*self.run_keys).agg(
            F.min("revision").alias("first"), F.max("revision").alias("revision")).persist()
        runs = known.unionByName(arrived).groupBy(*self.run_keys).agg(
            F.min("first").alias("first"), F.max("revision").alias("revision")).persist()
        # counted ahead, so that Spark knows how few they are when it plans the joins with the history
        again = self._again(runs).persist()
        replaced = known.select(*self.run_keys, F.col("revision").alias("before")).join(arrived, self.run_keys).filter(
            F.col("revision") > F.col("before")).select(*self.run_keys).persist()
        try:
            if arrived.isEmpty():
                return
            again.count()
            self._refresh(self.snapshots(again, batch_id=batch_id), again, replaced if replaced.count() else None)
            self.runs.replace(runs)
        finally:
            for df in (arrived, runs, again, replaced):
                df.unpersist()

    def _refresh(self, rows: DataFrame, again: DataFrame, replaced: DataFrame | None) -> None:
        touched, samples, alerts = rows.select(*KEY).distinct(), self.newest.read(GAME_SNAPSHOTS), self.alerts.read(ALERT_SCHEMA)
        corrected = touched.limit(0)
        if replaced is not None:
            corrected = self.store.read().filter(F.col("place_id").isNotNull()).join(replaced, self.run_keys, "left_semi").select(*KEY).distinct().persist()
            touched = touched.union(corrected).distinct()
        touched = touched.persist()

        merged = _without(samples.join(touched, KEY, "left_semi").unionByName(rows.select(*SNAPSHOT_COLUMNS)), corrected)
        if replaced is not None:
            merged = merged.unionByName(self._history(again, corrected))
        tail = series_tail(merged, HISTORY_SAMPLES).select(*SNAPSHOT_COLUMNS)
        if "alerts" in self.outputs:
            # what follows the newest sample of its series needs no more than that one
            last = latest_rows(samples.join(touched, KEY, "left_semi"), KEY, [c for c in SNAPSHOT_COLUMNS if c not in KEY])
            late = rows.alias("r").join(last.alias("l"), KEY).filter(
                F.struct("r.ts", "r.run_id") <= F.struct("l.ts", "l.run_id")).select(*KEY).union(corrected).distinct().persist()
            fresh = growth_jumps(_without(last.select(*SNAPSHOT_COLUMNS).unionByName(rows.select(*SNAPSHOT_COLUMNS)), late))
            if not late.isEmpty():
                alerts = _without(alerts, late)
                fresh = fresh.unionByName(growth_jumps(self._history(again, late)))
            self.alerts.replace(alerts.unionByName(fresh))
            late.unpersist()
        state = self.spark.read.schema(GAME_SNAPSHOTS).parquet(self.newest.replace(_without(samples, touched).unionByName(tail)))
        if "cards" in self.outputs:
            fresh = game_cards(state.join(touched, KEY, "left_semi")).select(*[f.name for f in CARD_SCHEMA.fields])
            version = self.cards.replace(_without(self.cards.read(CARD_SCHEMA), touched).unionByName(fresh))
            if self.rules is not None:
                write_dashboard(self.spark.read.schema(CARD_SCHEMA).parquet(version), self.rules, f"{self.out}/dashboard")
        if "movers" in self.outputs:
            self.movers.replace(top_movers(self.snapshots(again), latest_ts(state) or EPOCH, 24).select(*MOVER_COLUMNS))
        touched.unpersist()
        corrected.unpersist()

    def _history(self, again: DataFrame, keys: DataFrame) -> DataFrame:
        """All stored samples of some series, read from their key buckets."""
        buckets = [r["b"] for r in keys.select(key_bucket(buckets=self.store.buckets).alias("b")).distinct().collect()]
        return self.snapshots(again, buckets).join(keys, KEY, "left_semi")


def card_changes(old: DataFrame, new: DataFrame, figures=("players", "growth_24h", "peak_players", "days_tracked")) -> DataFrame:
    """The games whose cards differ in any of the ``figures``, with the old and the new ones.
    All of one side are null for a game that has no card there."""
    def named(cards: DataFrame, prefix: str) -> DataFrame:
        return cards.select(*KEY, *(F.col(f).alias(f"{prefix}_{f}") for f in figures))

    both = named(old, "old").join(named(new, "new"), KEY, "full")
    same = [F.col(f"old_{f}").eqNullSafe(F.col(f"new_{f}")) for f in figures]
    return both.filter(~F.array_min(F.array(*same))).select(*KEY, *(f"{side}_{f}" for f in figures for side in ("old", "new")))


def refresh_stream(spark: SparkSession, snapshots_path: str, out_dir: str, checkpoint: str,
                   rules: DataFrame | None = None, outputs=("cards", "movers", "alerts"),
                   max_files_per_trigger: int | None = None, available_now: bool = True, run_keys=("run_id",)):
    """Start the incremental refresh of the chosen outputs.

    ``snapshots_path`` holds snapshot rows, for instance the ingest store; pass the store's
    ``STORE_KEYS`` as ``run_keys`` if categories are collected apart.
    """
    refresh = SnapshotRefresh(spark, out_dir, rules, outputs, run_keys)
    stream = read_stream(spark, snapshots_path, REVISED_SNAPSHOTS, max_files_per_trigger)
    return run_stream(stream, refresh.process, checkpoint, available_now), refresh


# ---------------------------------------------------------------- jobs

def _job(spark: SparkSession, tables_dir: str, outputs, with_rules: bool = False) -> SnapshotRefresh:
    from trendlens.session import work_dir
    from trendlens.sources.tables import read_rules, table_path
    out = work_dir(spark, "stream-refresh")
    rules = read_rules(spark, tables_dir) if with_rules else None
    _, refresh = refresh_stream(spark, table_path(tables_dir, "game_snapshots"), out, f"{out}/_checkpoint",
                                rules, outputs)
    return refresh


def stream_refresh_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh = _job(spark, tables_dir, ("cards",), with_rules=True)
    return refresh.cards.read(CARD_SCHEMA).select(
        "category", "place_id", "players", "growth_24h", "growth_7d", "acceleration", "avg_growth_7d",
        "peak_players", "peak_ts", "pct_from_peak", "days_tracked")


def stream_refresh_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh = _job(spark, tables_dir, ("movers",))
    return refresh.movers.read(MOVER_SCHEMA).select(
        "category", "rank", "place_id", "name", "current", "old", "growth")


def stream_growth_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    refresh = _job(spark, tables_dir, ("alerts",))
    return refresh.alerts.read(ALERT_SCHEMA)
