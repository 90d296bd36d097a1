"""Shared DataFrame steps of the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendlens.session import work_dir


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Compute once and keep the rows as a table in the shared checkpoint folder, where
    they outlive any executor.  For intermediate results that several steps read."""
    return saved_with(df)[0]


def saved_with(df: DataFrame, **figures: Column) -> tuple[DataFrame, dict]:
    """Like ``saved``, and give aggregates of the rows, taken while they are written."""
    path = f"{work_dir(df.sparkSession, 'corpus')}/rows"
    observation = Observation()
    if figures:
        df = df.observe(observation, *(value.alias(name) for name, value in figures.items()))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get if figures else {}


def sha256_of(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def packed(df: DataFrame) -> DataFrame:
    """The rows as one struct column ``row``, so that added columns cannot clash with theirs."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"))


def unpacked(df: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The fields ``columns`` of ``row``, in order, with ``new`` columns added.

    A field whose name equals a new one, in any case, gives way to it in place.
    """
    fresh = {name.lower(): value.alias(name) for name, value in new.items()}
    row = [fresh.pop(c.lower(), None) if c.lower() in fresh else F.col("row").getField(c).alias(c)
           for c in columns]
    return df.select(*row, *fresh.values())


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch of a DataFrame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)


def spread_hot_keys(rows: DataFrame, keys: DataFrame, key: list[str], count: str, row_salt: Column,
                    total: int, salts: int = 64) -> tuple[DataFrame, DataFrame]:
    """Prepare a join of ``rows`` with ``keys`` in which no key meets all its rows in one task.

    ``keys`` has one row per key with the number of its rows in ``count``.  Keys
    that hold over 1/1,000 of the ``total`` rows are hot; there are at most
    1,000 of them, so the list can be broadcast.  Their rows are spread over
    ``salts`` parts and the key is repeated for each part.  Join on
    ``[*key, "salt"]``.
    """
    hot = F.col(count) * 1_000 > F.lit(total)
    listed = F.broadcast(keys.filter(hot).select(*key, F.lit(True).alias("is_hot")))
    spread = rows.join(listed, key, "left").withColumn(
        "salt", F.when(F.col("is_hot"), F.pmod(F.xxhash64(row_salt), F.lit(salts)).cast("int")).otherwise(F.lit(0)))
    repeated = keys.withColumn("salt", F.explode(
        F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return spread.drop("is_hot"), repeated
