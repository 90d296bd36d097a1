"""Removal of lines that many documents share: notices, menus, licence texts."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, packed, read_documents, saved, sha256_of, spread_hot_keys, unpacked
from trendlens.llm.words import LOWER_ASCII

MIN_DOCUMENTS = 10
MIN_CHARS = 1


def line_hashes(text: str | None, min_chars: int) -> list[bytes | None]:
    """Per line, 128 bits that stand for the line without white space at its ends and with
    A-Z in lower case; null if that has under ``min_chars`` characters."""
    keys = (line.strip(b" \t\n\x0b\x0c\r") for line in (text or "").encode().translate(LOWER_ASCII).split(b"\n"))
    return [xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else None for key in keys]


def _lines(min_chars: int):
    """One row per distinct line of every text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, found = [], []
        for i, text in enumerate(batch.column("text")):
            lines = set(line_hashes(text.as_py(), min_chars)) - {None}
            owners += [i] * len(lines)
            found += lines
        return pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(owners, pa.int64())), pa.array(found, pa.binary())],
                                          ["doc", "line"])

    return run


def _rebuild(min_chars: int):
    """The lines that stay, and how many there were and went."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, sizes, dropped = [], [], []
        row = batch.column("row")
        for value, common in zip(row.field("text"), batch.column("common").to_pylist(), strict=True):
            text = value.as_py()
            lines = (text or "").split("\n")
            sizes.append(len(lines))
            if common:
                gone = set(common)
                lines = [x for x, key in zip(lines, line_hashes(text, min_chars), strict=True) if key not in gone]
            dropped.append(sizes[-1] - len(lines))
            texts.append("\n".join(lines) if dropped[-1] else text)
        return pa.RecordBatch.from_arrays([row, pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                                          ["row", "kept", "lines", "dropped"])

    return run


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Returns ``docs`` with ``text`` rebuilt from the lines that stay, in order,
    and two more columns (replaced if ``docs`` has them): ``n_lines`` before
    dropping and ``n_dropped``.  Keys under ``min_chars`` characters are never
    dropped.  A null text counts as one empty line and stays null.  Rows that
    repeat a ``doc_id`` count as one document, and so do all rows without one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = map_batches(docs.select(F.col("doc_id").alias("doc"), "text"), _lines(min_chars), f"doc {kind}, line binary")
    common = saved(lines.groupBy("line").agg(F.count_distinct(F.struct("doc")).alias("n")).filter(F.col("n") >= min_documents))
    total = common.agg(F.sum("n")).first()[0] or 0
    found, keys = spread_hot_keys(lines, common, ["line"], "n", F.col("doc"), total)
    found = found.join(keys, ["line", "salt"]).groupBy("doc").agg(F.collect_set("line").alias("common"))
    rows = packed(docs)
    both = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc")), "left").select("row", "common")
    rebuilt = map_batches(both, _rebuild(min_chars), f"row {rows.schema[0].dataType.simpleString()}, kept string, lines long, dropped long")
    return unpacked(rebuilt, docs.columns, text=F.col("kept"), n_lines=F.col("lines"), n_dropped=F.col("dropped"))


def common_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: lines, lines dropped and a digest of the text that stays."""
    cleaned = drop_common_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_of(F.col("text")).alias("kept_sha256"))
