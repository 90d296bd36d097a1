"""The daily cycle: collect the landed runs, then publish dashboard and report of the same store.

Store, dashboard and report change together.  Each step writes beside what is already
there, and a cycle counts only once its entry is published, which names all three.  If it stops before,
readers keep the previous set, and the next cycle starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.timeutil import EPOCH, ts_literal
from trendlens.plans.dashboard import game_cards, write_dashboard
from trendlens.plans.ingest import LandedRuns, append_snapshots, landed_runs
from trendlens.plans.movers import latest_ts, mover_entries, mover_report, read_reports, top_movers, write_reports
from trendlens.session import work_dir
from trendlens.sources.runs import append_runs, newest_revision, read_if_present
from trendlens.sources.tables import STORE_KEYS, publish, published, read_rules, read_snapshots, read_store


def import_history(snapshots: DataFrame, out_dir: str) -> None:
    """Start the store of a cycle with the samples collected so far, repeats once."""
    append_runs(snapshots, f"{out_dir}/store", STORE_KEYS, once_by=["place_id"])


def run_cycle(landed: LandedRuns, out_dir: str, as_of=None) -> dict:
    """Collect the landed runs into the store under ``out_dir`` and publish what follows from it.

    A landed run replaces what the store holds for it, in every category.  ``as_of`` is the report time, by
    default that of the newest sample.  Returns the published entry: the store's ``revision``, the folder of the
    ``dashboard``, the ``outbox`` and the report time.
    """
    spark, rules, store = landed.rules.sparkSession, landed.rules, f"{out_dir.rstrip('/')}/store"
    stored = read_if_present(spark, f"{store}/kind=run", "category string")
    append_snapshots(landed.snapshots(), store, landed.runs, rules.select("category").union(stored).distinct())

    revision = newest_revision(spark, store)
    rows = read_store(spark, store, upto=revision)
    report_ts = as_of or latest_ts(rows) or EPOCH
    dashboard = write_dashboard(game_cards(rows), rules, f"{out_dir}/dashboards/{revision}")
    report = mover_report(mover_entries(top_movers(rows, report_ts)), rules)
    # an outbox per cycle: its messages are not to be delivered before the cycle is published
    outbox = f"{out_dir}/outboxes/{revision}"
    write_reports(report.withColumns({"period": F.lit("daily"), "report_ts": ts_literal(report_ts)}), outbox)
    entry = {"revision": revision, "dashboard": dashboard, "outbox": outbox}
    publish(spark, out_dir, entry)
    return entry


def cycle_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The store as the last published cycle left it; empty before the first."""
    entry = published(spark, out_dir)
    return read_store(spark, f"{out_dir}/store", upto=entry["revision"] if entry else 0)


def cycle_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per configured category what the last published cycle shows: the games in dashboard order and the movers,
    and how many rows it ``saved`` in the store."""
    entry = published(spark, out_dir)
    shown = spark.read.schema("category string, label string, total_games bigint, place_ids array<bigint>").json(f"{entry['dashboard']}/categories")
    movers = read_reports(spark, entry["outbox"]).select("category", F.col("place_ids").alias("mover_ids"))
    saved = read_if_present(spark, f"{out_dir}/store/kind=row", "category string, revision bigint").filter(
        F.col("revision") == entry["revision"]).groupBy("category").agg(F.count("*").alias("saved"))
    return shown.join(movers, "category").join(saved, "category", "left").select(
        "category", "label", F.coalesce("saved", F.lit(0)).cast("long").alias("saved"), "total_games", "place_ids", "mover_ids")


def collect_export_notify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cycle over a folder's landed runs, on top of its stored history."""
    out = work_dir(spark, "cycle")
    import_history(read_snapshots(spark, tables_dir), out)
    landed = landed_runs(spark, tables_dir, persist=True)
    run_cycle(landed, out)
    landed.release()
    return cycle_summary(spark, out)
