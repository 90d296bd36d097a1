"""Ranking operators: bounded top-k per group and full ranks over large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import checkpoint_root


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``, numbered 1..k.

    Spark runs ``row_number() <= k`` as a partial group limit before the shuffle,
    so each map task sends at most ``k`` rows per group even for a hot group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number every row of each group 1..n in ``order`` without a per-group task.

    A plain ranking window sends a whole group to one task, and one category can
    hold most games.  Instead the rows are range-partitioned and sorted on
    (group, order), so a large group spans several partitions; each row's rank
    is its position inside its partition plus the number of the group's rows in
    earlier partitions, taken from a small (partition, group) count table.
    The indexed rows are checkpointed so the positions are fixed when read twice.
    ``order`` must make the order total (end with a unique column).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g) for g in group] + list(order)
    checkpoint_root(spark)
    indexed = (df.repartitionByRange(n, *sort_cols)
               .sortWithinPartitions(*sort_cols)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
               .checkpoint())
    counts = indexed.groupBy("_pid", *group).agg(F.min("_mid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {g: f"_g{i}" for i, g in enumerate(group)}
    offsets = counts.select(F.col("_pid").alias("_opid"), *[F.col(g).alias(a) for g, a in renamed.items()],
                            "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    joined = indexed.join(offsets, cond, "inner")
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(rank_col))
