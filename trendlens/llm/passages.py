"""Removal of passages that repeat within or across documents, by recompression.

Each text's words are rewritten in rounds.  A round puts every symbol into a left
or a right half by a hash and joins each left symbol with a right one after it into
a new symbol, named by a hash of the two.  Names depend on content alone, so all
tasks agree on them without sharing a dictionary, and equal passages get equal
symbols except next to their edges.  Runs of one word need no rule of their own:
equal symbols fall into the same half and are never joined, so a passage that cuts
a run still agrees with its other occurrences.

Spark then works in two exchanges.  The first finds phrases of high-level symbols
that occur more than once; every repeated window contains one.  The second compares
the windows of words around them and finds those that started earlier elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, packed, read_documents, saved, sha256_of, unpacked
from trendlens.llm.words import covered, mix, phrase_hashes, slices, text_bytes, whole_phrases

WINDOW_WORDS = 20

# Two rounds leave at least four agreeing symbols in any two occurrences of 20 words:
# each round loses one symbol at either edge and at most halves the rest.
_ROUNDS = 2
_PHRASE = 3

_BUCKET_BYTES = 1 << 24    # text whose entries meet in one group
_CHUNK_WORDS = 2_000_000   # words whose entries are compared before they are sent

# An entry asks whether its key occurs elsewhere, tells that it does, or is settled already.
_ASK, _TELL, _KNOWN = 0, 1, 2
_SENT = "bucket int, kind int, docs binary, counts binary, keys binary, places binary"
_FOUND = "doc long, found array<int>"


def recompress(names: np.ndarray, owner: np.ndarray, rounds: int = _ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols after some rounds, and the word at which each begins."""
    at = np.arange(len(names))
    for step in range(rounds):
        left = (mix(names, 100 + step) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(names), dtype=bool)
        joined[:-1] = left[:-1] & ~left[1:] & (owner[at[:-1]] == owner[at[1:]])
        pair = names.copy()
        pair[:-1] = np.where(joined[:-1], mix(names[:-1] + mix(names[1:], 200 + step), 300 + step), names[:-1])
        stays = np.ones(len(names), dtype=bool)
        stays[1:] = ~joined[:-1]
        names, at = pair[stays], at[stays]
    return names, at


def symbol_phrases(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and last word (excluded) of the phrases that stand for a text.

    Of every two neighbouring phrases the one with the lower hash is taken.
    """
    names, at = recompress(hashes, owner)
    ends = np.append(at[1:], len(hashes))
    whole = whole_phrases(owner[at], _PHRASE)
    keys = phrase_hashes(names, _PHRASE)[whole]
    low = np.zeros(len(keys), dtype=bool)
    near = np.flatnonzero((np.diff(whole) == 1) & (np.diff(owner[at[whole]]) == 0))
    first = keys[near] <= keys[near + 1]
    low[near[first]] = True
    low[near[~first] + 1] = True
    whole = whole[low]
    return keys[low], at[whole], ends[whole + _PHRASE - 1]


def _send(bucket: np.ndarray, kind: int, doc: np.ndarray, key: np.ndarray, place: np.ndarray | None) -> Iterator[tuple]:
    """One row per bucket with its entries, sorted by document."""
    order = np.lexsort((doc, bucket))
    bucket, doc, key = bucket[order], doc[order], key[order]
    place = place[order] if place is not None else None
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if a == b:
            continue
        new = np.concatenate([[0], np.flatnonzero(np.diff(doc[a:b])) + 1])
        counts = np.diff(np.append(new, b - a)).astype(np.int32)
        yield (int(bucket[a]), kind, doc[a:b][new].tobytes(), counts.tobytes(), key[a:b].tobytes(),
               place[a:b].tobytes() if place is not None else b"")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)],
        [c.split()[0] for c in _SENT.split(", ")])


def _chunks(batches: Iterator[pa.RecordBatch], entries) -> Iterator[tuple[np.ndarray, ...]]:
    """The entries of every slice, gathered until they stand for enough words."""
    held: list[tuple[np.ndarray, ...]] = []
    words = 0
    for batch in batches:
        for part in slices(batch.column("row").field("text")):
            held.append(entries(batch, part))
            words += len(part.starts)
            if words >= _CHUNK_WORDS:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, words = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc").to_numpy(zero_copy_only=False).astype(np.int64)


def _phrase_sender(buckets: int):
    """Send the phrases of all texts; those found twice in a chunk are settled there."""

    def entries(batch: pa.RecordBatch, part) -> tuple[np.ndarray, np.ndarray]:
        owner = part.text_of_word()
        keys, first, _ = symbol_phrases(part.hashes(), owner)
        return keys, _doc_ids(batch)[part.first + owner[first]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc in _chunks(batches, entries):
            order = np.argsort(keys)
            keys, doc = keys[order], doc[order]
            same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
            single = ~same[1:] & ~same[:-1]
            first = same[1:] & ~same[:-1]
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            short = keys.astype(np.uint32)
            rows = [*_send(bucket[single], _ASK, doc[single], short[single], None),
                    *_send(bucket[first], _TELL, doc[first], short[first], None),
                    *_send(doc[~single] % buckets, _KNOWN, doc[~single], short[~single], None)]
            if rows:
                yield _batch(rows)

    return run


def _entries(table: pa.Table, key_type: type) -> tuple[np.ndarray, ...]:
    """Kind, document, key and place of all entries of a group."""
    parts = []
    for kind, docs, counts, keys, places in zip(*(table.column(c).to_pylist() for c in (
            "kind", "docs", "counts", "keys", "places")), strict=True):
        doc = np.repeat(np.frombuffer(docs, dtype=np.int64), np.frombuffer(counts, dtype=np.int32))
        place = np.frombuffer(places, dtype=np.int32) if places else np.zeros(len(doc), dtype=np.int32)
        parts.append((np.full(len(doc), kind, dtype=np.int8), doc, np.frombuffer(keys, dtype=key_type), place))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _by_document(doc: np.ndarray, found: np.ndarray) -> pa.Table:
    order = np.argsort(doc, kind="stable")
    doc, found = doc[order], found[order]
    new = np.concatenate([[0], np.flatnonzero(np.diff(doc)) + 1]) if len(doc) else np.zeros(0, dtype=np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(doc)).astype(np.int32)), pa.array(found.view(np.int32)))
    return pa.table({"doc": pa.array(doc[new]), "found": lists})


def _shared_phrases(table: pa.Table) -> pa.Table:
    """The phrases of each document that occur more than once."""
    kind, doc, keys, _ = _entries(table, np.uint32)
    asked = np.flatnonzero(kind != _KNOWN)
    _, inverse = np.unique(keys[asked], return_inverse=True)
    times = np.bincount(inverse, np.where(kind[asked] == _TELL, 2, 1))
    shared = kind == _KNOWN
    shared[asked] = (times[inverse] > 1) & (kind[asked] == _ASK)
    return _by_document(doc[shared], keys[shared])


def _later(keys: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Flags the entries whose key starts earlier too: in a smaller document or place."""
    order = np.lexsort((place, doc, keys))
    k, d, p = keys[order], doc[order], place[order]
    group = np.concatenate([[True], k[1:] != k[:-1]])
    first = np.flatnonzero(group)[np.cumsum(group) - 1] if len(k) else np.zeros(0, dtype=np.int64)
    later = np.empty(len(k), dtype=bool)
    later[order] = (d != d[first]) | (p != p[first])
    return later


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of lists of lists, and where those of each row begin."""
    column = column.fill_null([]) if column.null_count else column
    inner = column.flatten()
    outer = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    sizes = np.concatenate([[0], np.cumsum(inner.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return inner.flatten().to_numpy(zero_copy_only=False), sizes[outer]


def _window_sender(buckets: int, window: int):
    """Send the windows around shared phrases; of equal ones in a chunk only the first
    is sent, the others are settled."""

    def entries(batch: pa.RecordBatch, part) -> tuple[np.ndarray, ...]:
        found, at = _lists(batch.column("found"))
        owner, hashes = part.text_of_word(), part.hashes()
        keys, first, last = symbol_phrases(hashes, owner)
        # is the phrase among those found in its own text?
        own = owner[first].astype(np.uint64) << np.uint64(32) | keys.astype(np.uint32)
        texts = np.repeat(np.arange(part.n_texts), np.diff(at[part.first:part.first + part.n_texts + 1]))
        listed = texts.astype(np.uint64) << np.uint64(32) | found[at[part.first]:at[part.first + part.n_texts]].view(np.uint32)
        shared = np.isin(own, listed)
        # windows that hold a whole phrase begin from its last word less a window to its first word
        steps = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(steps, np.maximum(last[shared] - window, 0), 1)
        np.add.at(steps, first[shared] + 1, -1)
        whole = whole_phrases(owner, window)
        whole = whole[np.cumsum(steps)[whole] > 0]
        begin = part.word_offsets()[owner[whole]]
        return (phrase_hashes(hashes, window)[whole], phrase_hashes(hashes, window, 1)[whole],
                _doc_ids(batch)[part.first + owner[whole]], (whole - begin).astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, other, doc, place in _chunks(batches, entries):
            known = _later(keys, doc, place)
            bucket = (other % np.uint64(buckets)).astype(np.int64)
            rows = [*_send(bucket[~known], _ASK, doc[~known], keys[~known], place[~known]),
                    *_send(doc[known] % buckets, _KNOWN, doc[known], keys[known], place[known])]
            if rows:
                yield _batch(rows)

    return run


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Where the windows of each document begin that started earlier elsewhere."""
    kind, doc, keys, place = _entries(table, np.uint64)
    repeated = kind == _KNOWN
    asked = np.flatnonzero(~repeated)
    repeated[asked] = _later(keys[asked], doc[asked], place[asked])
    return _by_document(doc[repeated], place[repeated])


def _remover(window: int):
    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        row = batch.column("row")
        data, offsets = text_bytes(row.field("text"))
        found, at = _lists(batch.column("found"))
        texts, sizes, removed = [], [], []
        for i in range(batch.num_rows):
            words = data[offsets[i]:offsets[i + 1]].tobytes().split()
            starts = found[at[i]:at[i + 1]]
            gone = 0
            if len(starts):
                inside = covered(starts[starts < len(words)], window, len(words))
                gone = int(inside.sum())
            texts.append(b" ".join(compress(words, ~inside) if gone else words))
            sizes.append(len(words))
            removed.append(gone)
        return pa.RecordBatch.from_arrays([row, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                                           pa.array(removed, pa.int64())], ["row", "kept", "words", "removed"])

    return remove


def _identified(docs: DataFrame) -> tuple[DataFrame, Column]:
    """The packed rows, and the number under which a row's text is compared: its ``doc_id``.

    Where one ``doc_id`` has several texts, all but one get a number of their own, above 2**62.
    """
    rows = packed(docs)
    doc_id, text = F.col("row.doc_id").cast("long"), F.xxhash64("row.text")
    repeated = rows.groupBy(doc_id.alias("id")).count().filter("id is not null and count > 1")
    if repeated.isEmpty():    # reads the ids only
        return rows, doc_id
    several = rows.join(repeated.select("id"), doc_id == F.col("id")).groupBy("id").agg(
        F.min(text).alias("first"), F.max(text).alias("last")).filter("first != last")
    own = F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text"), 2).bitwiseOR(F.lit(1 << 62))
    number = F.when(text != F.col("first"), own).otherwise(doc_id)
    return rows.join(saved(several), doc_id == F.col("id"), "left").select("row", number.alias("number")), F.col("number")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    A window is ``window`` (20 or more) consecutive words of one document; earlier
    means in a smaller ``doc_id`` or further up in the same document.  Windows are
    judged on the input, so the first occurrence of a passage always stays whole.
    ``text`` becomes the words that stay, joined by single spaces, and two columns
    are added (replaced if there): ``n_words`` before removal and ``n_removed``.

    A null text has no words and becomes empty.  Rows without a ``doc_id`` are not
    compared and lose nothing.  Equal rows count as one document and keep the same words.
    Different texts of one ``doc_id`` are documents of their own: one of them has the
    place of that ``doc_id`` in the order, the others come after all smaller ids than 2**62.
    """
    if window < WINDOW_WORDS:
        raise ValueError(f"a window takes at least {WINDOW_WORDS} words")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // _BUCKET_BYTES)
    rows, number = _identified(docs)
    texts = rows.filter(number.isNotNull()).select(F.struct("row.text").alias("row"), number.alias("doc"))

    def judged(sent: DataFrame, judge) -> DataFrame:
        answers = sent.groupBy("bucket").applyInArrow(judge, _FOUND)
        return answers.groupBy("doc").agg(F.collect_list("found").alias("found"))

    phrases = judged(texts.mapInArrow(_phrase_sender(buckets), _SENT), _shared_phrases)
    # both joins take the same rows by the same key, so that Spark moves the texts only once
    key = number.eqNullSafe(F.col("doc"))
    around = rows.join(phrases, key).select("row", "doc", "found")
    windows = judged(around.mapInArrow(_window_sender(buckets, window), _SENT), _repeated_windows)
    both = rows.join(windows, key, "left").select("row", "found")
    cleaned = map_batches(both, _remover(window),
                          f"row {rows.schema[0].dataType.simpleString()}, kept string, words long, removed long")
    return unpacked(cleaned, docs.columns, text=F.col("kept"), n_words=F.col("words"), n_removed=F.col("removed"))


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: words, words removed and a digest of those that stay."""
    cleaned = remove_repeated_passages(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", sha256_of(F.col("text")).alias("kept_sha256"))
