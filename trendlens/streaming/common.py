"""Shared pieces of the streaming jobs: stream sources, a batch-keyed store and
versioned result tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.series import without_repeats
from trendlens.sources.tables import publish, published

STORE_BUCKETS = 64
ROWS_PER_WRITE_TASK = 4_000_000


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder; a table stored as one local Parquet file is
    watched through a glob that matches exactly that file.
    """
    if "://" not in path and os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def run_stream(stream: DataFrame, process, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start ``foreachBatch(process)`` with a checkpoint.

    With ``available_now`` the query consumes everything available and stops
    (a one-shot run); otherwise it keeps running on ``processing_time``.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def key_bucket(cols=("category", "place_id"), buckets: int = STORE_BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


class BatchStore:
    """An append-only copy of streamed rows, partitioned by micro-batch and key bucket.

    Rewriting a batch's partitions replaces them, so replaying a batch after a
    failure does not duplicate rows.  Reads can be pruned to key buckets.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, buckets: int = STORE_BUCKETS):
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets

    def append(self, rows: DataFrame, batch_id: int, rows_per_task: int = ROWS_PER_WRITE_TASK,
               once_by: Sequence[str] = ()) -> None:
        """Write one batch, about one file per bucket.

        Rows are shuffled to their bucket before the write, so a batch makes one
        file per bucket instead of one per (task, bucket).  A batch larger than
        ``rows_per_task`` spreads each bucket over several tasks by a salt on
        (place_id, run_id), so a bucket holding a hot game is still split.

        Rows of one sample series and run that are also equal in the columns ``once_by`` are
        stored once, which the same shuffle serves.
        """
        spread = max(1, -(-rows.count() // rows_per_task))
        staged = (rows.withColumn("bucket", key_bucket(buckets=self.buckets))
                  .withColumn("_salt", F.pmod(F.xxhash64("place_id", "run_id"), F.lit(spread)))
                  .repartition(self.buckets * spread, "bucket", "_salt"))
        if once_by:
            staged = without_repeats(staged, ["bucket", "_salt", "category", "place_id"], ["run_id", *once_by])
        (staged.drop("_salt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{self.path}/batch_id={int(batch_id)}"))

    def read(self, buckets: list[int] | None = None, batch_id: int | None = None) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch_id", T.LongType()),
                                                        T.StructField("bucket", T.IntegerType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], self.schema)
            raise
        if buckets is not None:
            df = df.filter(F.col("bucket").isin(buckets))
        if batch_id is not None:
            df = df.filter(F.col("batch_id") == batch_id)
        return df.select(*[f.name for f in self.schema.fields])


class VersionedTable:
    """A result table replaced as a whole: each version is a new folder and the
    ``_current`` pointer moves only after the version is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> str | None:
        entry = published(self.spark, self.path)
        return None if entry is None else entry["version"]

    def read(self, schema: T.StructType) -> DataFrame:
        version = self.current()
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version)

    def replace(self, df: DataFrame) -> str:
        version = f"{self.path}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(version)
        publish(self.spark, self.path, {"version": version})
        return version
