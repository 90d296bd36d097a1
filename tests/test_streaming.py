"""Streaming jobs give the batch result regardless of batch boundaries, restarts,
late rows and replayed input."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from oracle import as_multiset, diff
from trendlens.plans import dashboard, ingest, movers
from trendlens.sources.tables import read_rules, read_snapshots, read_store, read_table
from trendlens.sources.schemas import INGESTED_COLUMNS
from trendlens.streaming.ingest_stream import ingest_stream, read_funnel
from trendlens.streaming.refresh import (ALERT_SCHEMA, CARD_SCHEMA, MOVER_SCHEMA, growth_jumps,
                                         refresh_stream)


def _split_by_run(src: str, parts: int, folder: str, late_first: bool = True) -> list[str]:
    """Write ``src`` as several files of whole runs; newer runs first so older ones land late."""
    table = pq.read_table(src)
    runs = sorted(set(table.column("run_id").to_pylist()), reverse=late_first)
    groups = [runs[i::parts] for i in range(parts)]
    paths = []
    for i, group in enumerate(groups):
        piece = table.filter(pc.is_in(table.column("run_id"), value_set=pa.array(group, pa.int64())))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_refresh_stream_equals_batch_after_restart_and_replay(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-refresh-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    paths = _split_by_run(f"{sf_dir}/game_snapshots.parquet", 5, staging)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _stage(paths, landing, 2)
    refresh_stream(spark, landing, out, ckpt, read_rules(spark, sf_dir), max_files_per_trigger=1)
    _stage(paths, landing, 5)
    # the same rows land again under another name: repeats must not count twice
    pq.write_table(pq.read_table(paths[0]), os.path.join(landing, "part-999-repeat.parquet"))
    _, refresh = refresh_stream(spark, landing, out, ckpt, read_rules(spark, sf_dir), max_files_per_trigger=2)

    snaps = read_snapshots(spark, sf_dir)
    card_cols = ["category", "place_id", "players", "growth_24h", "growth_7d", "acceleration",
                 "avg_growth_7d", "peak_players", "peak_ts", "pct_from_peak", "days_tracked", "name", "visits"]
    e = as_multiset(dashboard.game_cards(snaps).collect(), card_cols)
    g = as_multiset(refresh.cards.read(CARD_SCHEMA).collect(), card_cols)
    assert e == g, diff(e, g)

    mover_cols = ["category", "rank", "place_id", "name", "current", "old", "growth"]
    e = as_multiset(movers.top_movers(snaps, movers.latest_ts(snaps), 24).collect(), mover_cols)
    g = as_multiset(refresh.movers.read(MOVER_SCHEMA).collect(), mover_cols)
    assert e == g, diff(e, g)

    alert_cols = [f.name for f in ALERT_SCHEMA.fields]
    e = as_multiset(growth_jumps(snaps).collect(), alert_cols)
    g = as_multiset(refresh.alerts.read(ALERT_SCHEMA).collect(), alert_cols)
    assert e == g, diff(e, g)
    assert os.path.exists(os.path.join(out, "dashboard", "_current"))


def _split_docs(src: str, folder: str) -> list[str]:
    """One file per landed listing row, in landing order (late runs and repeats included)."""
    table = pq.read_table(src)
    paths = []
    for i in range(table.num_rows):
        path = os.path.join(folder, f"doc-{i:03d}.parquet")
        pq.write_table(table.slice(i, 1), path)
        paths.append(path)
    return paths


def test_ingest_stream_equals_batch_ingest(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    paths = _split_docs(f"{sf_dir}/listing_docs.parquet", staging)
    lookups = read_table(spark, sf_dir, "universe_responses")
    details = read_table(spark, sf_dir, "detail_responses")
    rules = read_table(spark, sf_dir, "category_rules")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    half = max(1, len(paths) // 2)
    _stage(paths, landing, half)
    ingest_stream(spark, landing, lambda: lookups, lambda: details, rules, out, ckpt, max_files_per_trigger=1)
    _stage(paths, landing, len(paths))
    pq.write_table(pq.read_table(paths[0]), os.path.join(landing, "doc-999-relanded.parquet"))
    _, stream_paths = ingest_stream(spark, landing, lambda: lookups, lambda: details, rules, out, ckpt, max_files_per_trigger=3)

    batch = ingest.LandedRuns(read_table(spark, sf_dir, "listing_docs"), lookups, details, rules, persist=False)
    e = as_multiset(batch.snapshots().collect(), INGESTED_COLUMNS)
    g = as_multiset(read_store(spark, stream_paths["store"]).select(*INGESTED_COLUMNS).collect(), INGESTED_COLUMNS)
    assert e == g, diff(e, g)
    cols = ingest.FUNNEL_COLUMNS
    e = as_multiset(batch.funnel().collect(), cols)
    g = as_multiset(read_funnel(spark, stream_paths["funnel"]).collect(), cols)
    assert e == g, diff(e, g)


def test_batch_store_keeps_every_row_whether_or_not_buckets_are_salted(spark, sf_dir):
    from trendlens.sources.schemas import GAME_SNAPSHOTS
    from trendlens.streaming.common import BatchStore, key_bucket
    rows = read_snapshots(spark, sf_dir).dropDuplicates(["category", "place_id", "run_id"])
    expected = as_multiset(rows.collect(), rows.columns)
    for per_task in (10 ** 9, 5_000):
        store = BatchStore(spark, os.path.join(tempfile.mkdtemp(prefix="batch-store-"), "s"), GAME_SNAPSHOTS)
        store.append(rows, 0, rows_per_task=per_task)
        store.append(rows, 0, rows_per_task=per_task)   # a replayed batch replaces itself
        back = store.read().select(*rows.columns)
        assert as_multiset(back.collect(), rows.columns) == expected
        some = store.read([0, 1, 2]).select(*rows.columns)
        want = rows.filter(key_bucket().isin(0, 1, 2))
        assert as_multiset(some.collect(), rows.columns) == as_multiset(want.collect(), rows.columns)
