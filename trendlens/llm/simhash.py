"""Documents with nearly the same SimHash fingerprint, by a self-join of the fingerprints' binary trie.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's three-word
shingles.  The distinct fingerprints form a binary trie, and pairs of its nodes are
traversed together: each pair carries the number of bits in which its prefixes differ,
and a pair that exceeds the limit is dropped with everything below it.

Spark traverses the upper levels: each round splits the node pairs that still hold many
fingerprints by their next four bits.  A pair that holds few is finished in one task, bit by bit.
However many fingerprints share a prefix, no task gets more than a bounded number.
A fingerprint goes to as many node pairs as its prefix has others within the limit, which
grows with the square of the prefix's length: 11 at four bits, 37 at eight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, read_documents, saved, saved_with, spread_hot_keys
from trendlens.llm.near_duplicates import connect
from trendlens.llm.words import slices

SHINGLE_WORDS = 3
MAX_DIFFERENT_BITS = 2
HASH_SEED = 42
BITS = 64

_STEP_BITS = 4            # bits that one round on Spark splits by; divides 64
_TASK_PRINTS = 20_000     # fingerprints of each node of a pair that one task finishes
_HASHES_AT_ONCE = 1 << 16


def fingerprint(words: bytes, starts: np.ndarray, ends: np.ndarray, n: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, given as its words joined by spaces and where each lies.

    Fewer than ``n`` words are one shingle.  A bit is set if it is in over half the hashes; without words none is.
    """
    if not len(starts):
        return 0
    n = min(n, len(starts))
    ones, first, last = np.zeros(BITS, dtype=np.int64), starts[:len(starts) - n + 1], ends[n - 1:]
    for i in range(0, len(first), _HASHES_AT_ONCE):
        spans = zip(first[i:i + _HASHES_AT_ONCE].tolist(), last[i:i + _HASHES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(words[a:b], HASH_SEED) for a, b in spans], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.uint64)[0])


def _fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
    prints = []
    for part in slices(batch.column("text"), lower=True):
        sizes = part.ends - part.starts
        # the words joined by single spaces, whatever lay between them
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, dtype=np.uint8)
        steps = np.zeros(len(part.data) + 1, dtype=np.int8)
        steps[part.starts] += 1
        steps[part.ends] -= 1
        letters = part.data[np.cumsum(steps[:-1], dtype=np.int8) > 0]
        inside = np.ones(len(joined), dtype=bool)
        inside[ends] = False
        joined[inside] = letters
        words, at = joined.tobytes(), part.word_offsets()
        prints += [fingerprint(words, starts[a:b], ends[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                                      ["doc_id", "print"])


def close_pairs(left: np.ndarray, right: np.ndarray, same: bool, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the sorted fingerprints ``left`` and ``right`` that differ in at most ``budget`` bits below ``depth``.

    Returns their positions.  With ``same``, both sides are one node, and each pair comes once.
    """
    one = np.zeros(1, dtype=np.int64)
    a, a_end, b, b_end = one, one + len(left), one, one + len(right)
    spent, twin, found = one, np.array([same]), []
    for bit in range(depth, BITS):
        if not len(a):
            break
        # the children of a node are its fingerprints without and with the bit
        mask = np.uint64(1 << (BITS - 1 - bit))
        cuts = []
        for prints, start, end in ((left, a, a_end), (right, b, b_end)):
            ones = np.concatenate([[0], np.cumsum((prints & mask) != 0)])
            cuts.append(end - (ones[end] - ones[start]))
        a_cut, b_cut = cuts
        a, a_end, b, b_end, spent, twin = (np.concatenate(parts) for parts in zip(
            (a, a_cut, b, b_cut, spent, twin), (a_cut, a_end, b_cut, b_end, spent, twin),
            (a, a_cut, b_cut, b_end, spent + 1, np.zeros_like(twin)),
            # the two halves of one node meet once
            (a_cut, a_end, b, np.where(twin, b, b_cut), spent + 1, np.zeros_like(twin)), strict=True))
        kept = (a < a_end) & (b < b_end) & (spent <= budget) & ~(twin & (a_end - a == 1))
        # pairs of single fingerprints are compared at once
        single = kept & (a_end - a == 1) & (b_end - b == 1)
        differ = np.bitwise_count((left[a[single]] ^ right[b[single]]) & np.uint64((1 << (BITS - depth)) - 1))
        found.append((a[single][differ <= budget], b[single][differ <= budget]))
        kept &= ~single
        a, a_end, b, b_end, spent, twin = (x[kept] for x in (a, a_end, b, b_end, spent, twin))
    return tuple(np.concatenate([f[side] for f in found]) if found else one[:0] for side in (0, 1))


def _finish(table: pa.Table) -> pa.Table:
    """Links within one node pair, of which the group key holds the depth and what remains of the limit."""
    prints, right = (table.column(c).to_numpy() for c in ("print", "right"))
    depth, budget, same = (table.column(c)[0].as_py() for c in ("depth", "budget", "same"))
    sides = [np.sort(prints[right == side].view(np.uint64)) for side in ((False, False) if same else (False, True))]
    a, b = close_pairs(*sides, same, depth, budget)
    return pa.table({"a": pa.array(sides[0][a].view(np.int64)), "b": pa.array(sides[1][b].view(np.int64))})


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_DIFFERENT_BITS) -> DataFrame:
    """All pairs (``a``, ``b``) of the distinct fingerprints ``print`` that differ in at most ``max_bits`` bits.

    A fingerprint has few others so close to it, so the pairs grow with the fingerprints.
    """
    step = F.lit((1 << _STEP_BITS) - 1)
    # a node pair is named by the hash of its path; rows of a pair of two nodes know their side
    rows = saved(prints.select("print", F.lit(0).cast("long").alias("pair"), F.lit(False).alias("right"),
                               F.lit(True).alias("same"), F.lit(max_bits).alias("budget")))
    links = []
    for depth in range(0, BITS + 1, _STEP_BITS):
        sizes = rows.groupBy("pair").agg(F.count("*").alias("size"), F.count_if("right").alias("rights"), F.first("same").alias("one"))
        live = sizes.filter(F.when(F.col("one"), F.col("size") > 1).otherwise((F.col("rights") > 0) & (F.col("rights") < F.col("size"))))
        largest = F.greatest("rights", F.col("size") - F.col("rights"))
        small, figures = saved_with(rows.join(live.select("pair", (largest <= _TASK_PRINTS).alias("small")), "pair"),
                                    small=F.count_if("small"), large=F.count_if(~F.col("small")))
        if figures["small"]:
            links.append(small.filter("small").withColumn("depth", F.lit(depth)).select(
                "pair", "print", "right", "same", "budget", "depth").groupBy("pair").applyInArrow(_finish, "a long, b long"))
        if not figures["large"]:
            break
        # the next bits of the fingerprint, and those of every node that it may still meet
        own = F.shiftrightunsigned("print", BITS - _STEP_BITS - depth).bitwiseAND(step).cast("int")
        flips = F.array(*(F.struct(F.lit(m).alias("flip"), F.lit(m.bit_count()).alias("cost")) for m in range(1 << _STEP_BITS)))
        met = small.filter("not small").withColumn("own", own).select(
            "*", F.inline(F.filter(flips, lambda f: f["cost"] <= F.col("budget")))).withColumn("other", F.col("own").bitwiseXOR(F.col("flip")))
        # children of one node meet each other once, the smaller on the left
        right = F.when(F.col("same"), F.col("own") > F.col("other")).otherwise(F.col("right"))
        low = F.when(right, F.col("other")).otherwise(F.col("own"))
        high = F.when(right, F.col("own")).otherwise(F.col("other"))
        rows = met.select("print", F.xxhash64("pair", low, high).alias("pair"), right.alias("right"),
                          (F.col("same") & (F.col("flip") == 0)).alias("same"), (F.col("budget") - F.col("cost")).alias("budget"))
    out = links[0] if links else prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    for more in links[1:]:
        out = out.union(more)
    return out


def simhash_groups(docs: DataFrame, max_bits: int = MAX_DIFFERENT_BITS) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_bits`` bits.

    ``docs`` has ``doc_id`` and ``text``.  Returns per row ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Words are separated by white space, A-Z in lower case.  A text without words, or null, has the
    fingerprint zero and is linked like any other.  Rows that repeat a ``doc_id`` have each its own
    fingerprint; a row without one takes part, and its group may have no other id than null.
    """
    signed = saved(map_batches(docs.select("doc_id", "text"), _fingerprints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long"))
    classes, figures = saved_with(signed.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("members")), rows=F.count("*"), members=F.coalesce(F.sum("members"), F.lit(0)))
    labels = connect(saved(close_fingerprints(classes.select("print"), max_bits)))
    known = classes.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn("label", F.coalesce("label", "print"))
    groups = known.join(known.groupBy("label").agg(F.min("first_id").alias("component_id")), "label").select("print", "members", "component_id")
    rows, keys = spread_hot_keys(signed, saved(groups), ["print"], "members", F.col("doc_id"), figures["members"])
    return rows.join(keys, ["print", "salt"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``."""
    return simhash_groups(read_documents(spark, tables_dir))
