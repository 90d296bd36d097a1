"""Incremental ingest: process landed runs as their listing documents arrive.

``listing_docs`` is read as a file stream.  Each micro-batch holds one or more
landed listings; their runs' lookup and detail responses are read from the
landed tables at that moment and the runs go through the same plan as the
batch ingest (every join, rank and cap is keyed on the run, so runs in one
micro-batch never mix).  In the store and the funnel a run that comes again replaces
itself, so a run landing twice, a replayed batch or a restart leaves exactly the
batch-ingest result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlens.plans.ingest import LandedRuns, ingest_runs, read_funnel
from trendlens.sources.rules import require_categories
from trendlens.sources.schemas import INGESTED_COLUMNS, LISTING_DOCS
from trendlens.sources.tables import read_store, table_path
from trendlens.streaming.common import read_stream, run_stream


def ingest_stream(spark: SparkSession, listing_path: str, universe_responses: Callable[[], DataFrame],
                  detail_responses: Callable[[], DataFrame], rules: DataFrame, out_dir: str, checkpoint: str,
                  categories=None, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the incremental ingest; outputs go to ``out_dir/{store,funnel,listing_quarantine}``.

    The response tables are opened by their functions for every batch, since a
    DataFrame keeps the files it found when it was made and would miss later ones.
    """
    require_categories(rules, categories)
    paths = {"store": f"{out_dir}/store", "funnel": f"{out_dir}/funnel",
             "quarantine": f"{out_dir}/listing_quarantine"}

    def process(batch: DataFrame, batch_id: int) -> None:
        runs_in_batch = batch.select("run_id").distinct()
        lookups = universe_responses().join(runs_in_batch, "run_id", "left_semi")
        details = detail_responses().join(runs_in_batch, "run_id", "left_semi")
        landed = LandedRuns(batch, lookups, details, rules, categories)
        try:
            ingest_runs(landed, out_dir)
        finally:
            landed.release()

    stream = read_stream(spark, listing_path, LISTING_DOCS, max_files_per_trigger)
    query = run_stream(stream, process, checkpoint, available_now)
    return query, paths


def _run_job(spark: SparkSession, tables_dir: str):
    from trendlens.session import work_dir
    from trendlens.sources.tables import read_table
    out = work_dir(spark, "stream-ingest")
    _, paths = ingest_stream(spark, table_path(tables_dir, "listing_docs"),
                             lambda: read_table(spark, tables_dir, "universe_responses"),
                             lambda: read_table(spark, tables_dir, "detail_responses"),
                             read_table(spark, tables_dir, "category_rules"),
                             out, f"{out}/_checkpoint")
    return paths


def stream_ingest_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed listing through the ingest and read the store back."""
    paths = _run_job(spark, tables_dir)
    return read_store(spark, paths["store"]).select(*INGESTED_COLUMNS)


def stream_ingest_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed listing through the ingest and read the maintained funnel back."""
    paths = _run_job(spark, tables_dir)
    return read_funnel(spark, paths["funnel"])
