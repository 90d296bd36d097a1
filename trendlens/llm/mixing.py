"""Mixing of sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.frames import packed, read_documents, saved, unpacked

BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17

# A document's draw has 63 bits; the top 12 name one of 4,096 steps of its source.
_STEP_SHIFT = 51


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the distinct sources, by code point with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return sources.select("source").distinct().withColumn("weight", F.element_at(listed, turn.cast("int")))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Split ``budget`` over sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has ``source_size`` and ``weight``.  Sources whose share exceeds
    their limit are clamped to it, and the excess goes to the others by weight,
    until no share is above a limit.  If all limits together are below the budget,
    every source stops at its own.  Only sums come to the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = limit <= F.col("weight") * F.lit(level)
        full, weight, count = sources.agg(
            F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if count == clamped or not weight:
            break
        clamped, level = count, max(0.0, (budget - (full or 0.0)) / weight)
    share = F.when(above, limit).otherwise(F.col("weight") * F.lit(level)) if weight else limit
    return sources.withColumn("target", F.least(limit, share))


def mix_sources(docs: DataFrame, weights: DataFrame | Sequence[float], budget_share: float = BUDGET_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Decide how often the mix takes each document.

    ``weights`` has one row per ``source`` with its ``weight`` (0 where a source
    is missing), or lists weights that the sources take in turn.  The budget is
    ``budget_share`` times the words of all documents.  A source whose target is
    2.3 times its size takes every document twice and, in the order of a seeded
    hash of ``doc_id``, as many documents a third time as make up the rest; the
    total misses the target by at most half a document.

    New columns, which replace any of the same name: ``size`` (words),
    ``source_size``, ``target`` (of the source), ``copies`` and ``taken``
    (``size * copies``).  Rows without a source form one source.  Rows that repeat
    a ``doc_id`` share its draw.  A null or empty text has size 0.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    sized = saved(docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw")))
    steps = saved(sized.groupBy("source", F.shiftright("draw", _STEP_SHIFT).alias("step")).agg(F.sum("size").alias("step_size")))
    sources = steps.groupBy("source").agg(F.sum("step_size").alias("source_size"))
    table = weights if isinstance(weights, DataFrame) else cyclic_weights(sources, weights)
    table = table.select(F.col("source").alias("w_source"), "weight")
    sources = saved(sources.join(table, F.col("source").eqNullSafe(F.col("w_source")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = fill_targets(sources, budget_share * total, max_epochs).withColumn(
        "whole", F.floor(epochs + F.lit(1e-9))).withColumn(
        "part", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    rates = saved(rates.withColumn("part", F.when(F.col("part") < 0.5, F.lit(0.0)).otherwise(F.col("part"))).select(
        F.col("source").alias("m_source"), "source_size", "target", "whole", "part"))

    # the step of each source in which its partial repetition ends, then the draw within that step
    before = F.sum("step_size").over(Window.partitionBy("source").orderBy("step")) - F.col("step_size")
    last_steps = steps.withColumn("before", before).join(
        rates, F.col("source").eqNullSafe(F.col("m_source"))).filter(
        (F.col("before") < F.col("part")) & (F.col("before") + F.col("step_size") >= F.col("part"))).select(
        F.col("source").alias("l_source"), "step", "before", "part")
    within = Window.partitionBy("l_source", "step").orderBy("draw")
    cut = sized.join(last_steps, F.col("source").eqNullSafe(F.col("l_source"))
                     & (F.shiftright("draw", _STEP_SHIFT) == F.col("step"))).withColumn(
        "reach", F.col("before") + F.sum("size").over(within) - F.col("size") / 2).groupBy("l_source", "step").agg(
        F.max(F.when(F.col("reach") < F.col("part"), F.col("draw"))).alias("last")).select(
        "l_source", F.coalesce("last", F.shiftleft("step", _STEP_SHIFT) - 1).alias("last_draw"))
    plan = saved(rates.join(cut, F.col("m_source").eqNullSafe(F.col("l_source")), "left").drop("l_source", "part"))

    row_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id")), 1)
    size = word_count(F.col("row.text"))
    copies = F.col("whole") + F.when(row_draw <= F.col("last_draw"), F.lit(1)).otherwise(F.lit(0))
    return unpacked(packed(docs).join(plan, F.col("row.source").eqNullSafe(F.col("m_source"))), docs.columns,
                    size=size, source_size=F.col("source_size"), target=F.col("target"),
                    copies=copies, taken=size * copies)


def repeated(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, numbered from 1 in ``copy``."""
    copies = F.when(F.col("copies") > 0, F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return mixed.withColumn("copy", F.explode(copies))


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, target and words taken for every row of ``documents``, sources weighing 5, 2, 1 in turn."""
    docs = read_documents(spark, tables_dir).select("doc_id", "source", "text")
    return mix_sources(docs, [5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")
