"""Operators over snapshot series.

A *series* is the sequence of samples of one game in one category, ordered by
``ts`` then ``run_id``.  Stored rows may be repeated verbatim; repeats are equal
in (category, place_id, run_id), and within a series (ts, run_id) identifies a
sample.

Popularity is heavy-tailed: one series can hold a large share of all rows.  The
operators here therefore avoid sending a whole series to one task:

* newest-row lookups are ``max(struct(ts, run_id, ...))`` aggregates, which
  combine map-side and absorb repeats;
* the newest-N tail is a ``dense_rank() <= N`` filter, which Spark runs as a
  partial group limit before the shuffle, so at most N samples per series
  leave each map task;
* previous-row lookups work inside (series, time bucket) partitions and bridge
  bucket edges with a small per-bucket summary; buckets narrow as runs multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.timeutil import MICROS_PER_DAY

SERIES_KEY = ("category", "place_id")
SAMPLE_ORDER = ("ts", "run_id")
COPY_KEY = ("category", "place_id", "run_id")


def distinct_samples(snapshots: DataFrame) -> DataFrame:
    """Drop repeated rows.  Repeats are equal in (category, place_id, run_id).

    The shuffle is keyed on the run as well, so a hot series is spread out.
    """
    return snapshots.dropDuplicates(list(COPY_KEY))


def without_repeats(rows: DataFrame, within: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Keep one of the rows that are equal in the columns ``within`` and ``by``.

    Costs one sort, and no shuffle if the rows are already partitioned by some of the columns ``within``.
    They leave sorted by both, so a sorted write may follow directly.
    """
    this = F.struct(*by)
    before = F.lag(this).over(Window.partitionBy(*within).orderBy(*by))
    return rows.withColumn("_copy", F.coalesce(before == this, F.lit(False))).filter(~F.col("_copy")).drop("_copy")


def latest_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEY,
                cols: Sequence[str] = (), order: Sequence[str] = SAMPLE_ORDER,
                alias: str = "latest") -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple, as columns ``order + cols``.

    Implemented as ``max(struct(...))``: repeated rows cannot change it and the
    aggregate combines map-side, so a hot key costs one row per map task.
    """
    fields = [*order, *[c for c in cols if c not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias(alias)
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"{alias}.{c}").alias(c) for c in fields]))


def series_tail(snapshots: DataFrame, n: int = 60, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The newest ``n`` distinct samples of every series, repeats removed.

    Adds ``age``: 1 for the newest sample up to ``n`` for the oldest kept.
    ``dense_rank`` gives repeats the same rank, so the filter keeps exactly the
    newest ``n`` samples; Spark applies the rank limit before and after the
    shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("run_id").desc())
    ranked = snapshots.withColumn("age", F.dense_rank().over(w))
    return ranked.filter(F.col("age") <= n).dropDuplicates([*keys, "run_id"])


MIN_BUCKET_MICROS = 1_000_000
BUCKET_TARGET_SAMPLES = 1_000_000
# A bucket width that leaves every series in one piece.
WHOLE_SERIES = 2 ** 62


def bucket_width(samples: DataFrame, target: int = BUCKET_TARGET_SAMPLES,
                 widest: int = MICROS_PER_DAY) -> int:
    """Width in microseconds of the time buckets that ``with_prior`` splits series into.

    A series holds at most one sample per run, so one series' bucket holds at most
    the runs that started in it.  With runs spread over the stored span, a width
    of ``span * target / runs`` keeps a bucket near ``target`` samples.  The width
    is ``widest`` while runs are few and narrows as they multiply (never below a
    second).  Costs one small aggregate over ``ts`` and ``run_id``.
    """
    row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"),
                      F.approx_count_distinct("run_id", 0.05).alias("runs")).first()
    if row is None or row["runs"] <= target and widest == WHOLE_SERIES or not row["runs"]:
        return widest
    span = max(int(row["hi"]) - int(row["lo"]), 1)
    return int(max(MIN_BUCKET_MICROS, min(widest, span * target // int(row["runs"]))))


def _bucket(ts: Column, bucket_micros: int) -> Column:
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(bucket_micros))) / F.lit(bucket_micros)).cast("long")


def with_prior(samples: DataFrame, cols: Sequence[str], cond: Column | None = None,
               keys: Sequence[str] = SERIES_KEY, name: str = "prior",
               dedupe: bool = True, bucket_micros: int | None = None,
               keep_bucket: bool = False) -> DataFrame:
    """Attach, to every sample, the latest earlier sample of its series.

    ``name`` becomes a struct column (ts, run_id, *cols) of the latest sample
    that precedes the row in (ts, run_id) order and satisfies ``cond`` (any
    sample when ``cond`` is None); null when there is none.

    Work is partitioned by (series, time bucket): within a bucket a window gives
    the answer; for the first rows of a bucket the answer comes from a
    per-(series, bucket) summary carried forward over earlier buckets.  That
    summary holds one row per series and bucket, so even a series holding a
    third of the table is split across as many tasks as it has buckets.  The
    bucket is ``bucket_micros`` wide, by default a day or less as chosen by
    ``bucket_width`` from the number of runs.  With ``dedupe`` repeated rows are
    dropped inside the same partitioning (they share ts and run_id).  With
    ``keep_bucket`` the ``_bucket`` column stays, so a following window over
    (series, _bucket) reuses this partitioning instead of shuffling again.
    With the width ``WHOLE_SERIES`` there is no edge to bridge, which saves the summary and its join.
    """
    if bucket_micros is None:
        bucket_micros = bucket_width(samples)
    keys = list(keys)
    part = [*keys, "_bucket"]
    order = [F.col("ts"), F.col("run_id")]
    x = samples.withColumn("_bucket", _bucket(F.col("ts"), bucket_micros))
    w = Window.partitionBy(*part).orderBy(*order)
    if dedupe:
        same = (F.lag("ts").over(w) == F.col("ts")) & (F.lag("run_id").over(w) == F.col("run_id"))
        x = x.withColumn("_copy", F.coalesce(same, F.lit(False))).filter(~F.col("_copy")).drop("_copy")
    payload = F.struct(F.col("ts"), F.col("run_id"), *[F.col(c) for c in cols])
    hit = payload if cond is None else F.when(cond, payload)
    if cond is None:
        x = x.withColumn("_intra", F.lag(payload).over(w))
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
        x = x.withColumn("_intra", F.max(hit).over(frame))
    if bucket_micros == WHOLE_SERIES:
        out = x.withColumnRenamed("_intra", name)
        return out if keep_bucket else out.drop("_bucket")
    summary = x.groupBy(*part).agg(F.max(hit).alias("_last"))
    carry = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(*part, F.max("_last").over(carry).alias("_cross"))
    out = (x.join(edges, part, "left")
           .withColumn(name, F.coalesce(F.col("_intra"), F.col("_cross")))
           .drop("_intra", "_cross"))
    return out if keep_bucket else out.drop("_bucket")
