"""Rendering of logged conversations, without the snapshots that a longer one contains.

Chat services often log a conversation again after every turn.  A rolling hash over the
turns names every beginning of a conversation, so that one which is only the beginning
of a longer one is found by a join, without comparing conversations.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, saved

_BEGIN, _MIDDLE, _END = "<|", "|>\n", "<|end|>\n"


def _beginnings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per conversation, the hash of its first turn, of its first two, and so on."""
    found = []
    for turns in batch.column("turns").to_pylist():
        rolling, hashes = xxhash.xxh3_128(), []
        for turn in turns:
            for part in (turn["role"], turn["text"]):
                # the length goes first, so that no text can pass for two; null has none
                rolling.update(b"-" if part is None else b"%d:%b" % (len(part.encode()), part.encode()))
            hashes.append(rolling.digest())
        found.append(hashes)
    return pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(found, pa.list_(pa.binary()))], ["conv_id", "hashes"])


def render_turns(turns: Column) -> Column:
    """Turns as ``<|role|>``, a line break, the text and ``<|end|>``.  ``<|`` inside a text
    becomes ``< |``, so that it cannot open or end a turn."""
    def safe(text: Column) -> Column:
        return F.replace(F.coalesce(text, F.lit("")), F.lit(_BEGIN), F.lit("< |"))

    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(_BEGIN), safe(t["role"]), F.lit(_MIDDLE), safe(t["text"]), F.lit(_END))), "")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that is not the beginning of a longer one, rendered.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part.
    Turns go in the order of ``turn``, then role and text; rows repeated in all four count
    once.  Of equal conversations the one with the smallest ``conv_id`` stays.  Roles and
    texts are compared as they are; null differs from empty and is rendered as empty.
    Rows without a ``conv_id`` form one conversation.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (equal conversations, itself included)
    and ``text``.
    """
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    named = saved(map_batches(grouped, _beginnings, f"conv_id {kind}, hashes array<binary>"))
    # equal conversations are counted first, so that a join meets each only once
    whole = named.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min(F.struct(F.col("conv_id").isNull().alias("unknown"), "conv_id")).alias("first"), F.count("*").alias("n_copies"))
    begun = named.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    longest = whole.join(begun, "hash", "left_anti").select(F.col("first.conv_id").alias("kept_id"), "n_copies")
    return grouped.join(longest, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies", render_turns(F.col("turns")).alias("text"))


def chat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rendered conversations of the whole ``conversations`` table."""
    return render_conversations(spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet"))
