"""Detection of benchmark questions and answers inside training documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, packed, read_documents, unpacked
from trendlens.llm.words import LOWER_ASCII

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Benchmark text that goes into one automaton, which every Python worker holds
# in memory.  A larger benchmark takes one pass over the documents per block.
BLOCK_CHARS = 250_000

# Lower-cases A-Z, keeps letters, digits and all bytes of non-ASCII characters,
# and turns everything else into spaces.
_NORMAL = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in LOWER_ASCII)

_FOUND = "n_words long, hits array<struct<first:int,last:int>>, items array<string>"

_automata: dict[str, ahocorasick.Automaton] = {}


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def _as_text(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _automaton(key: str, items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """The automaton over all windows of the items, built once per worker."""
    if key not in _automata:
        owners: dict[str, set[str]] = {}
        sizes: dict[str, int] = {}
        for item_id, text in items:
            words = _words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                phrase = words[i:i + window]
                pattern = _as_text(phrase)
                sizes[pattern] = len(phrase)
                owners.setdefault(pattern, set()).update([item_id] if item_id is not None else [])
        automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            automaton.add_word(pattern, (sizes[pattern], tuple(ids)))
        if owners:
            automaton.make_automaton()
        _automata.clear()
        _automata[key] = automaton
    return _automata[key]


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Word count, merged runs of hit words (last excluded) and the items found."""
    words = _words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    normal = _as_text(words)
    found = list(automaton.iter(normal))
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), dtype=np.uint8) == 0x20)
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    lasts = np.searchsorted(spaces, [end for end, _ in found]).tolist()
    for first, last in sorted((last - size, last) for last, (_, (size, _)) in zip(lasts, found, strict=True)):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
        else:
            runs.append((first, last))
    for _, (_, ids) in found:
        items.update(ids)
    return len(words), runs, items


def _scanner(items: list[tuple[str, str]], window: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    key = uuid.uuid4().hex

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        automaton = _automaton(key, items, window)
        counts, hits, ids = [], [], []
        row = batch.column(0)
        earlier = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True)
        for text, (old_hits, old_ids) in zip(row.field("text"), earlier, strict=True):
            n, runs, found = _scan(text.as_py(), automaton)
            counts.append(n)
            hits.append([*old_hits, *({"first": a, "last": b} for a, b in runs)])
            ids.append(sorted({*old_ids, *found}))
        return pa.RecordBatch.from_arrays([
            row, pa.array(counts, pa.int64()),
            pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            pa.array(ids, pa.list_(pa.string()))], ["row", "n_words", "hits", "items"])

    return scan


def _blocks(benchmark: DataFrame, block_chars: int) -> list[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size.  A benchmark is a fixed set of
    questions; it does not grow with the corpus."""
    blocks: list[list[tuple[str, str]]] = [[]]
    size = 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(F.col("text").isNotNull())
    for item_id, text in items.toLocalIterator():
        if blocks[-1] and size + len(text) > block_chars:
            blocks.append([])
            size = 0
        blocks[-1].append((item_id, text))
        size += len(text)
    return blocks


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       min_hit_percent: float = MIN_HIT_PERCENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of letters, digits
    and non-ASCII characters, A-Z in lower case.  A window is ``window``
    consecutive words of an item; a shorter item is one window.  New columns,
    which replace any of the same name: ``n_words``; ``n_hit``, words inside any
    occurrence of a window; ``hits``, the runs of such words as word positions
    (``last`` excluded), which ``hit_texts`` maps back to the text; ``items``, the
    ids found, sorted as strings; ``contaminated``, whether the hit words are at
    least ``min_hit_percent`` of all.

    Documents are neither shuffled nor cut.  A null text has no words.  An item
    without an id marks words but is not listed; one without words finds nothing.
    """
    none = {"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<struct<first:int,last:int>>"),
            "items": F.array().cast("array<string>")}
    scanned = packed(docs).withColumns(none)
    schema = f"row {scanned.schema[0].dataType.simpleString()}, {_FOUND}"
    blocks = _blocks(benchmark, block_chars)
    for block in blocks:
        scanned = map_batches(scanned, _scanner(block, window), schema)
    # hits of several blocks can overlap; one block's are merged already
    n_hit = F.aggregate("hits", F.lit(0), lambda n, x: n + x["last"] - x["first"]) if len(blocks) == 1 else F.size(
        F.array_distinct(F.flatten(F.transform("hits", lambda x: F.sequence(x["first"], x["last"] - 1)))))
    n_hit = n_hit.cast("long")
    return unpacked(scanned, docs.columns, n_words=F.col("n_words"), n_hit=n_hit, hits=F.col("hits"),
                    items=F.col("items"),
                    contaminated=(n_hit > 0) & (n_hit * 100 >= F.col("n_words") * min_hit_percent))


def hit_texts(text: str, hits: list[tuple[int, int]]) -> list[str]:
    """The passages of the original text that the word positions ``hits`` cover."""
    raw = text.encode()
    inside = np.frombuffer(raw.translate(_NORMAL), dtype=np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return [raw[edges[2 * first]:edges[2 * last - 1]].decode() for first, last in hits]


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, benchmark words found, items found and the verdict."""
    found = find_contamination(read_documents(spark, tables_dir).select("doc_id", "text"),
                               spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
