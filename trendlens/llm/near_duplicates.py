"""Groups of documents that share most of their phrases, by min-max hashing.

A document's set of five-word shingles gets a signature: both the smallest and the
largest value under each permutation, so that one evaluation gives two entries.
Documents that agree on a whole band of entries are candidates.  Candidates are
confirmed on their full sets.

Documents with equal sets form one class, and only classes are compared.  Each is
first compared with one pivot of its buckets, so a large group of copies costs about one
comparison per member.  Buckets whose members are still unconnected form clusters, and every
pair of a cluster is decided at once, by counting common shingles in an inverted index.
No candidate is given up, and no pairs are written but those that connect something.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, read_documents, saved, saved_with, spread_hot_keys
from trendlens.llm.words import mix, phrase_hashes, slices, whole_phrases

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# 56 permutations give 112 entries in 28 bands of 4.  Two long documents at a similarity
# of 0.75 miss each other in all bands in about 2 of 100,000 cases.  The smallest and the
# largest value of a small set depend on each other, which makes it 5 of 100,000 for sets
# of a dozen shingles and more for smaller ones.  Sets of up to 7 therefore also meet
# through their keys less one shingle: at 0.75 or more, two of them differ by at most one
# shingle on either side.
_BANDS = 28
_BAND_ENTRIES = 4
_SMALL_SET = 7
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, _BANDS * _BAND_ENTRIES // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_GROUP_SHINGLES = 1_000_000   # shingles of the documents compared in one group
_BLOCK_SHINGLES = 300_000     # shingles of a part of a large cluster; every two parts meet in one task
_COUNTS_AT_ONCE = 1 << 20     # shared shingles counted at once


def shingle_sets(part, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the texts of a slice, sorted by text and hash, and where each
    text's begin.  A text of fewer words has all of them as its one shingle."""
    owner, hashes, at = part.text_of_word(), part.hashes(), part.word_offsets()
    whole = whole_phrases(owner, n)
    values, texts = [phrase_hashes(hashes, n)[whole]], [owner[whole]]
    sizes = np.diff(at)
    for size in range(1, n):
        short = np.flatnonzero(sizes == size)
        if len(short):
            values.append(mix(phrase_hashes(hashes, size)[at[short]], size))
            texts.append(short)
    values, texts = np.concatenate(values), np.concatenate(texts)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    values, texts = values[new], texts[new]
    return values, np.searchsorted(texts, np.arange(part.n_texts + 1))


def set_names(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set; equal sets have equal names."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values, 11))])
    return mix(sums[at[1:]] - sums[at[:-1]], 12).view(np.int64)


def band_keys(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per set, which must not be empty: a key for each band of its min-max signature."""
    keys = np.empty((len(at) - 1, _BANDS), dtype=np.uint64)
    per_band = _BAND_ENTRIES // 2
    for band in range(_BANDS):
        key = np.full(len(at) - 1, band + 1, dtype=np.uint64)
        for multiplier in _MULTIPLIERS[band * per_band:(band + 1) * per_band]:
            permuted = values * multiplier
            for entry in (np.minimum, np.maximum):
                key = mix(key * np.uint64(31) + entry.reduceat(permuted, at[:-1]))
        keys[:, band] = key
    return keys.view(np.int64)


def small_set_keys(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the small sets, and the set of each: one for the set and one for the set
    without each of its shingles.  Sets of one or two shingles have no similar ones."""
    parts, sizes = mix(values, 11), np.diff(at)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(parts)])
    whole = sums[at[1:]] - sums[at[:-1]]
    small = (sizes > 2) & (sizes <= _SMALL_SET)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = small[owner]
    keys = np.concatenate([whole[small], whole[owner[inside]] - parts[inside]])
    return mix(keys, 13).view(np.int64), np.concatenate([np.flatnonzero(small), owner[inside]])


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, names, bands, widths = [], [], [], []
    for part in slices(batch.column("text"), lower=True):
        values, at = shingle_sets(part)
        n = np.diff(at)
        full = np.flatnonzero(n)
        keys = np.zeros((part.n_texts, _BANDS), dtype=np.int64)
        if len(full):
            keys[full] = band_keys(values, np.append(at[full], len(values)))
        sizes.append(n)
        names.append(set_names(values, at))
        more, owner = small_set_keys(values, at)
        owner = np.concatenate([np.repeat(np.arange(part.n_texts), _BANDS), owner])
        bands.append(np.concatenate([keys.ravel(), more])[np.argsort(owner, kind="stable")])
        widths.append(np.bincount(owner, minlength=part.n_texts))
    ends = np.cumsum(np.concatenate([[0], *widths])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands)))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("h"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(names)), lists],
        ["doc_id", "h", "n_shingles", "set", "bands"])


def _compare(percent: int):
    """Confirm the pairs of a group on the full sets of its documents."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets: dict[int, np.ndarray] = {}
        for part in slices(table.column("text"), lower=True):
            values, at = shingle_sets(part)
            for name, a, b in zip(set_names(values, at).tolist(), at[:-1], at[1:], strict=True):
                sets[name] = values[a:b]
        found = []
        for name, partners in zip(table.column("set").to_pylist(), table.column("partners").to_pylist(), strict=True):
            for other in partners or ():
                # a text that repeats another's id may have come in its place
                if (x := sets.get(name)) is None or (y := sets.get(other)) is None:
                    continue
                small, large = (x, y) if len(x) < len(y) else (y, x)
                place = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[place] == small).sum())
                if 100 * common >= percent * (len(x) + len(y) - common):
                    found.append((name, other))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _confirm(pairs: DataFrame, shingles: int, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are similar enough; ``shingles`` is their total size.

    Pairs meet by ``b``, the pivot, spread over 64 parts by ``a``: a pivot with very
    many partners is copied a few times rather than compared in one task.
    """
    groups = max(24, shingles // _GROUP_SHINGLES)
    placed = pairs.withColumn("group", F.pmod(F.xxhash64("b", F.pmod(F.xxhash64("a"), F.lit(64))), F.lit(groups)))
    needed = placed.select("group", F.explode(F.array(
        F.struct(F.col("a").alias("set"), F.col("b").alias("partner")),
        F.struct(F.col("b").alias("set"), F.lit(None).cast("long").alias("partner")))).alias("x")
    ).groupBy("group", "x.set").agg(F.collect_list("x.partner").alias("partners"))
    return needed.join(texts, "set").groupBy("group").applyInArrow(_compare(percent), "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """Connected components: for every ``node`` of the links (``a``, ``b``) the smallest
    node it reaches, as ``label``.

    Each round gives a node the smallest label among its neighbours, then that label's
    own label, so long chains shorten quickly.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
        links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    labels = saved(both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("label")))
    changed = 1
    while changed:
        seen = both.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node").agg(F.min("label").alias("least"))
        lower = labels.join(seen, "node").select("node", F.col("label").alias("old"), F.least("label", "least").alias("via"))
        jumped, figures = saved_with(lower.join(labels.select(F.col("node").alias("via"), "label"), "via").select(
            "node", F.least("via", "label").alias("label"), "old"), changed=F.count_if(F.col("label") != F.col("old")))
        labels, changed = jumped.select("node", "label"), figures["changed"]
    return labels


def near_duplicate_groups(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``.  Words are separated by white space, A-Z in
    lower case.  Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself included)
    and ``kept`` (whether that is the document itself).

    A text without words, or null, has no shingles and is linked with nothing.  Rows
    without a ``doc_id`` are linked with nothing either and are kept, with a null
    ``component_id``.  Rows that repeat a ``doc_id`` are judged each by its own text.
    """
    return _judged(docs, percent).select("doc_id", "n_shingles", "component_id", "kept")


def _judged(docs: DataFrame, percent: int) -> DataFrame:
    """The groups, with a hash ``h`` of each text and ``first``: null if the row is linked
    with nothing for want of an id or words, else whether its id and text are the
    smallest of its group."""
    signed = saved(map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("h")), _sign,
                               f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, h long, n_shingles long, set long, bands array<long>"))
    linkable = signed.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes, figures = saved_with(linkable.groupBy("set").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "h")).alias("first_row"), F.first("n_shingles").alias("n"), F.count("*").alias("members"),
        F.first("bands").alias("bands")), rows=F.count("*"))
    entries = classes.select("set", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size"), F.min(F.struct("set", "n")).alias("least")).filter(
        "size > 1").select("bucket", "size", F.col("least.set").alias("pivot"), F.col("least.n").alias("pivot_n"))
    # pivots are the smallest names, the same in every band, so that a group's members mostly meet one
    members = saved(entries.join(shared, "bucket"))
    labels = _link_members(docs, classes, members, percent)

    known = classes.select("set", "first_row", "members").join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "label", F.coalesce("label", "set"))
    lowest = known.groupBy("label").agg(F.min("first_row").alias("lowest"))
    groups = saved(known.join(lowest, "label").select(
        "set", "members", F.col("lowest.doc_id").alias("component_id"), F.col("lowest.h").alias("first_h")))
    rows, keys = spread_hot_keys(signed.drop("bands"), groups, ["set"], "members", F.col("doc_id"), figures["rows"])
    linked = rows.join(keys, ["set", "salt"], "left")
    grouped = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    own = F.when(grouped, F.col("component_id")).otherwise(F.col("doc_id"))
    first = F.when(grouped, (F.col("component_id") == F.col("doc_id")) & (F.col("first_h") == F.col("h")))
    return linked.select("doc_id", "h", "n_shingles", own.alias("component_id"),
                         F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"), first.alias("first"))


def _link_members(docs: DataFrame, classes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Labels of the connected classes, from comparisons within the shared buckets."""
    involved = classes.join(members.select("set").distinct(), "set").select("set", F.col("first_id").alias("doc_id"))
    texts = saved(involved.join(docs.select("doc_id", "text"), "doc_id").select("set", "text"))

    def chosen(pairs: DataFrame) -> tuple[DataFrame, dict]:
        """Pairs whose sizes allow the similarity, with their number and total size."""
        near = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
        return saved_with(pairs.filter(near), rows=F.count("*"), shingles=F.coalesce(F.sum(F.col("na") + F.col("nb")), F.lit(0)))

    # first, every class with the pivot that it meets in most bands
    met = members.filter("set != pivot").groupBy(F.col("set").alias("a"), F.col("n").alias("na"), "pivot", "pivot_n").count()
    pairs, figures = chosen(met.groupBy("a", "na").agg(
        F.max_by(F.struct(F.col("pivot").alias("b"), F.col("pivot_n").alias("nb")), F.struct("count", -F.col("pivot"))).alias("p")
    ).select("a", "na", "p.b", "p.nb"))
    labels = connect(saved(_confirm(pairs, figures["shingles"], texts, percent)))

    # then all pairs among the members of buckets that are still apart
    named = members.join(labels.withColumnRenamed("node", "set"), "set", "left").select(
        "bucket", "set", "n", F.coalesce("label", "set").alias("label"))
    apart = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("set").alias("least")).filter(
        "low != high").select("bucket", "least")
    left, figures = saved_with(named.join(apart, "bucket").select("set", "n", "label", "least").distinct(), rows=F.count("*"))
    if not figures["rows"]:
        return labels
    clusters = connect(left.filter("set != least").select(F.col("set").alias("a"), F.col("least").alias("b")))
    rows = saved(left.select("set", "n", "label").distinct().join(clusters.select(F.col("node").alias("set"), F.col("label").alias("cluster")), "set"))
    found, links = saved_with(_compare_clusters(rows, texts, percent), rows=F.count("*"))
    return _merged(labels, found) if links["rows"] else labels


def _compare_clusters(rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the sets of each ``cluster`` as far as they are similar.

    A cluster with many shingles is cut into blocks, every two of which meet in one group; small ones share groups.
    """
    sizes, figures = saved_with(rows.groupBy("cluster").agg(F.ceil(F.sum("n") / _BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("n")),
                                shingles=F.sum("n"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    met = rows.join(sizes.drop("n"), "cluster").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    shared = F.pmod(F.xxhash64("cluster"), F.lit(max(24, figures["shingles"] // _GROUP_SHINGLES)))
    placed = met.select("set", "label", part.alias("part"), (F.col("block") > F.col("other")).alias("right"),
                        (F.col("block") != F.col("other")).alias("two"), F.when(F.col("blocks") == 1, shared).otherwise(part).alias("group"))
    return placed.join(texts, "set").groupBy("group").applyInArrow(_connect_parts(percent), "a long, b long")


def _connect_parts(percent: int):
    """Find what connects the differently labelled sets of each part of a group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, names = [], []
        for part in slices(table.column("text"), lower=True):
            values, at = shingle_sets(part)
            names.append(set_names(values, at))
            sets += np.split(values, at[1:-1])
        part, own, label, right, two = (table.column(c).to_numpy() for c in ("part", "set", "label", "right", "two"))
        # a text that repeats another's id may have come in its place, or twice
        rows = np.flatnonzero(np.concatenate(names) == own)
        rows = rows[np.unique(np.stack([part[rows], own[rows]]), axis=1, return_index=True)[1]]
        a, b = [], []
        for members in np.split(rows, np.flatnonzero(np.diff(part[rows])) + 1):
            side = right[members] if len(members) and two[members[0]] else None
            for i, j in connecting_pairs([sets[m] for m in members], label[members], side, percent):
                a.append(own[members[i]])
                b.append(own[members[j]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def connecting_pairs(sets: list[np.ndarray], labels: np.ndarray, side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Similar pairs that together connect all sets which similar pairs connect, beyond what equal labels do.

    With ``side``, only sets on different sides are compared.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((owner, np.concatenate(sets))) if len(sets) else owner
    shingles, owner = np.concatenate(sets)[order] if len(sets) else owner, owner[order]
    # each entry of the index meets the later ones of its shingle
    last = np.searchsorted(shingles, shingles, "right")
    later = last - np.arange(len(owner)) - 1
    by_set = np.argsort(owner, kind="stable")
    meetings = np.concatenate([[0], np.cumsum(later[by_set])])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    labels, found, first = np.unique(labels, return_inverse=True)[1], [], 0
    while first < len(sets):
        end = max(first + 1, int(np.searchsorted(meetings[bounds], meetings[bounds[first]] + _COUNTS_AT_ONCE, "right")) - 1)
        entries = by_set[bounds[first]:bounds[end]]
        width = later[entries]
        met = np.repeat(entries + 1 - np.concatenate([[0], np.cumsum(width)[:-1]]), width) + np.arange(width.sum())
        pairs = (np.repeat(owner[entries], width) - first) * len(sets) + owner[met]
        if (end - first) * len(sets) > 8 * _COUNTS_AT_ONCE:   # few of the possible pairs meet
            pairs, common = np.unique(pairs, return_counts=True)
        else:
            common = np.bincount(pairs)
            pairs = np.flatnonzero(common)
            common = common[pairs]
        i, j = pairs // len(sets) + first, pairs % len(sets)
        similar = 100 * common >= percent * (sizes[i] + sizes[j] - common)
        if side is not None:
            similar &= side[i] != side[j]
        i, j = i[similar], j[similar]
        while (new := np.flatnonzero(labels[i] != labels[j])).size:
            i, j = i[new], j[new]
            found.append((int(i[0]), int(j[0])))
            labels[labels == labels[j[0]]] = labels[i[0]]
        first = end
    return found


def _merged(labels: DataFrame, found: DataFrame) -> DataFrame:
    """The labels after more links (``a``, ``b``) are known."""
    ends = found
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")), end, "left").withColumn(
            f"label_{end}", F.coalesce(f"label_{end}", end))
    joined = connect(ends.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    nodes = labels.union(joined.select("node", F.col("node").alias("label"))).groupBy("node").agg(F.min("label").alias("label"))
    return saved(nodes.join(joined.select(F.col("node").alias("label"), F.col("label").alias("lower")), "label", "left").select(
        "node", F.coalesce("lower", "label").alias("label")))


def drop_near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Keep of each group of near duplicates one row, that with the smallest ``doc_id``.

    Rows that are linked with nothing stay.  If a ``doc_id`` repeats, each of its texts
    is judged by itself; of rows with the same id and text, one stays.
    """
    rows = _judged(docs, percent).filter(F.col("first").isNotNull()).groupBy("doc_id", "h").agg(
        F.min("first").alias("first"), F.count("*").alias("copies"))
    marked, figures = saved_with(rows.filter(~F.col("first") | (F.col("copies") > 1)).select(
        F.col("doc_id").alias("marked_id"), F.col("h").alias("marked_h"), "first"), repeated=F.count_if("first"))
    same = (docs["doc_id"] == F.col("marked_id")) & (F.xxhash64(docs["text"]) == F.col("marked_h"))
    if not figures["repeated"]:
        return docs.join(marked, same, "left_anti")
    copies = docs.join(marked.filter("first"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same, "left_anti").unionByName(copies)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles, group and verdict for every row of ``documents``."""
    return near_duplicate_groups(read_documents(spark, tables_dir).select("doc_id", "text"))
