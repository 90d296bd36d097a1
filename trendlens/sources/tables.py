"""Readers for the tracker's tables, always with declared schemas."""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.sources import schemas
from trendlens.sources.runs import append_runs, read_if_present, read_runs

# What a rerun replaces: the rows of one run and category.
STORE_KEYS = ("run_id", "category")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_snapshots(spark: SparkSession, tables_dir: str, categories=None) -> DataFrame:
    """The snapshot table, optionally restricted to some categories (pruned at the scan).
    It is empty before the first collection."""
    rows = read_if_present(spark, table_path(tables_dir, "game_snapshots"), schemas.GAME_SNAPSHOTS)
    return rows if categories is None else rows.filter(F.col("category").isin(list(categories)))


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_rules")


def read_store(spark: SparkSession, path: str, categories=None, upto: int | None = None) -> DataFrame:
    """Read a snapshot store written by this library, with ``upto`` as it was after that revision.

    A store that does not exist yet reads as an empty table with the declared
    schema, so dashboards and reports can run before the first collection.
    """
    rows = read_runs(spark, path, schemas.GAME_SNAPSHOTS, STORE_KEYS, upto)
    return rows if categories is None else rows.filter(F.col("category").isin(list(categories)))


def category_store_path(stores_dir: str, category: str) -> str:
    """Where the separate store of one category lies: a folder named by the percent-encoded category."""
    return f"{stores_dir.rstrip('/')}/{quote(category, safe='')}"


def read_category_stores(spark: SparkSession, stores_dir: str, rules: DataFrame) -> DataFrame:
    """Read separately kept stores, one per category, as one table tagged with the category.

    All stores are read in one scan, and a row's category is the name of the folder that its file lies in.
    Their times are ISO-8601 text with an offset.  Rows are kept as they are, repeats included.  A category of the
    rules without a store has no rows; stores of other categories are left out.  The stores know
    no runs, so a row's ``run_id`` is its time in microseconds, one value per collection.
    """
    fields = [f for f in schemas.GAME_SNAPSHOTS if f.name not in ("category", "run_id", "ts")]
    stored = T.StructType([*fields, T.StructField("ts", T.StringType())])
    try:
        rows = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(f"{stores_dir.rstrip('/')}/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schemas.GAME_SNAPSHOTS)
        raise
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    for _ in ("the path is a URI", "the folder is percent-encoded itself"):
        folder = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    tagged = rows.select("*", folder.alias("category")).join(F.broadcast(rules.select("category").distinct()), "category", "left_semi")
    ts = F.col("ts").cast("timestamp")
    return tagged.withColumns({"ts": ts, "run_id": F.unix_micros(ts)}).select(*schemas.SNAPSHOT_COLUMNS)


def combine_category_stores(spark: SparkSession, stores_dir: str, rules: DataFrame, path: str) -> None:
    """Bring separately kept category stores together into the store at ``path``, which ``read_store`` reads.

    Repeating the job, also after its stores have grown, leaves their rows once.
    """
    rows = read_category_stores(spark, stores_dir, rules)
    append_runs(rows, path, STORE_KEYS)


def publish(spark: SparkSession, path: str, entry: dict) -> None:
    """Make ``entry`` the current version of the result under ``path``.

    Versions are numbered and only ever added to ``path/_current``.  The one before
    stays readable until the new entry is complete, also if the writer stops midway.
    """
    number = ((published(spark, path) or {}).get("number") or 0) + 1
    spark.createDataFrame([(json.dumps({"number": number, **entry}),)], "value string").coalesce(1).write.mode(
        "append").text(f"{path.rstrip('/')}/_current")


def published(spark: SparkSession, path: str) -> dict | None:
    """The entry of the newest complete version under ``path``; None before the first."""
    number = F.get_json_object("value", "$.number").cast("long")
    try:
        newest = spark.read.text(f"{path.rstrip('/')}/_current").agg(F.max_by("value", number)).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if newest is None else json.loads(newest)
