"""Tables of collection runs in which a run that is collected again replaces itself.

Every append adds files and changes none, so its cost grows with the new rows, not with
what is stored.  Runs of an append share files of a common size, however many they are.  An
append has a revision number and lists the runs that it covers; readers skip rows of a
run that a later revision covers again, also when that one brought fewer rows or none.  Rows and
list are committed together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.series import without_repeats

ROWS, RUNS = "kind=row", "kind=run"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files under ``path``; an empty table if there is nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def newest_revision(spark: SparkSession, path: str) -> int:
    """The number of the last append to the table at ``path``; 0 before the first."""
    marks = read_if_present(spark, f"{path.rstrip('/')}/{RUNS}", "revision long")
    return marks.agg(F.max("revision")).first()[0] or 0


def append_runs(rows: DataFrame, path: str, keys: Sequence[str], runs: DataFrame | None = None,
                once_by: Sequence[str] = ()) -> None:
    """Append the rows of some runs to the table at ``path``, replacing what it holds for them.

    ``keys`` tell runs apart.  ``runs`` names those that are covered, with or without
    rows; by default they are those of the rows.  Repeating an append changes nothing.
    With ``once_by`` rows of a run that are equal in these columns are stored once; one shuffle and one sort
    by run serve this and the write.
    """
    path = path.rstrip("/")
    revision = newest_revision(rows.sparkSession, path) + 1
    covered = (rows if runs is None else runs).select(*keys).distinct()
    both = rows.withColumn("kind", F.lit("row")).unionByName(covered.withColumn("kind", F.lit("run")), allowMissingColumns=True)
    if once_by:
        both = without_repeats(both.repartition("kind", *keys), ["kind", *keys], once_by)
    else:
        # Spark merges small partitions and splits large ones up to its advisory size
        both = both.hint("rebalance", "kind")
    (both.withColumn("revision", F.lit(revision).cast("long"))
     .sortWithinPartitions("kind", *keys).write.mode("append").partitionBy("kind").parquet(path))


def read_runs(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
              upto: int | None = None) -> DataFrame:
    """The current rows of a table written by ``append_runs``; empty before the first append.

    With ``upto`` the table is read as it was after the append of that revision.
    """
    path = path.rstrip("/")
    rows = read_if_present(spark, f"{path}/{ROWS}", T.StructType([*schema, T.StructField("revision", T.LongType())]))
    covered = read_if_present(spark, f"{path}/{RUNS}", T.StructType([*(schema[k] for k in keys), T.StructField("revision", T.LongType())]))
    if upto is not None:
        rows, covered = (df.filter(F.col("revision") <= upto) for df in (rows, covered))
    # only runs that were collected again, usually few
    again = covered.groupBy(*(F.col(k).alias(f"again_{k}") for k in keys)).agg(
        F.max("revision").alias("newest"), F.min("revision").alias("first")).filter("first < newest")
    same = [F.col(k) == F.col(f"again_{k}") for k in keys]
    return rows.join(again, [*same, F.col("revision") < F.col("newest")], "left_anti").drop("revision")
