"""The best documents for each of many queries, by terms, with a dual-tree search.

Queries and documents are both arranged in trees whose nodes hold the greatest value of
each term below them.  What a node of queries can score with a node of documents is
bounded by those maxima.  Node pairs are followed downwards together, and a pair is left with
everything below it once its bound does not reach the weakest of the scores that its queries
already hold in their last place.  The result is exact.

Documents are read twice where they lie, for the statistics of the queries' terms and for
the search, and only each task's best results are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import read_documents, saved
from trendlens.llm.words import Slice, slices
from trendlens.operators.ranking import top_k

TOP = 50
QUERY_BLOCK_TERMS = 250_000   # terms of the queries searched for in one pass over the documents

_FAN_OUT = 8                # children of a node, in both trees
_LEVELS = 3                 # levels of a document tree above its documents
_DOCS = _FAN_OUT ** _LEVELS

# True for the bytes between terms: ASCII other than letters and digits.
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Slice, np.ndarray, np.ndarray]]:
    """Per slice of texts: where the known terms lie, as text and position in the sorted hashes ``vocabulary``."""
    for batch in batches:
        for part in slices(batch.column("text"), _BETWEEN, lower=True):
            hashes = part.hashes()
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
            yield batch, part, part.text_of_word()[known], at[known]


def _counter(vocabulary: np.ndarray):
    """Counts, for the rows of a task, of documents and terms, and of documents per known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        for _, part, owner, term in _terms(batches, vocabulary):
            documents += int((np.diff(part.word_offsets()) > 0).sum())
            terms += len(part.starts)
            holding += np.bincount(np.unique(owner * len(vocabulary) + term) % max(len(vocabulary), 1), minlength=len(vocabulary))
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found.tolist()], pa.int64()),
                                          pa.array([documents, terms, *holding[found].tolist()], pa.int64())], ["term", "n"])

    return count


@dataclass
class _Node:
    """Queries ``first`` to ``last`` (excluded) and the greatest weight of each of their terms."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    children: list[_Node]


def _query_tree(queries: list[np.ndarray], weights: np.ndarray) -> _Node:
    """A tree over queries, given as their term numbers; all queries weigh a term alike."""
    level = [_Node(i, i + 1, terms, weights[terms], []) for i, terms in enumerate(queries)]
    while len(level) > 1:
        groups = [level[i:i + _FAN_OUT] for i in range(0, len(level), _FAN_OUT)]
        union = [np.unique(np.concatenate([n.terms for n in group])) for group in groups]
        level = [_Node(g[0].first, g[-1].last, terms, weights[terms], g) for g, terms in zip(groups, union, strict=True)]
    return level[0]


class _Best:
    """The best documents so far of every query; of equal scores the smaller ids are better."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.ids = [np.empty(0, dtype=np.int64)] * queries
        self.scores = [np.empty(0, dtype=np.int64)] * queries
        self.needed = np.ones(queries, dtype=np.int64)   # the score that a further document must reach

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[query], ids]), np.concatenate([self.scores[query], scores])
        order = np.lexsort((ids, -scores))[:self.top]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.top:
            self.needed[query] = self.scores[query][-1]


@dataclass
class _DocumentTree:
    """Up to 512 documents: per level, from the documents up, the greatest value of each term in each node."""

    ids: np.ndarray
    row_of: np.ndarray        # row of a term in the maxima, -1 if no document holds it
    maxima: list[np.ndarray]

    def bounds(self, node: _Node, level: int, docs: np.ndarray) -> np.ndarray:
        """What a query of ``node`` can score at most with a document below each of ``docs``."""
        rows = self.row_of[node.terms]
        held = rows >= 0
        return node.weights[held] @ self.maxima[level][rows[held][:, None], docs]


def _document_tree(ids: np.ndarray, at: np.ndarray, term: np.ndarray, value: np.ndarray, terms: int) -> _DocumentTree:
    """A tree over the documents ``ids``, which hold ``term`` with ``value`` at the position ``at``."""
    held = np.unique(term)
    row_of = np.full(terms, -1)
    row_of[held] = np.arange(len(held))
    leaves = np.zeros((len(held), len(ids)), dtype=np.int64)
    leaves[row_of[term], at] = value
    maxima = [leaves]
    for _ in range(_LEVELS):
        maxima.append(np.maximum.reduceat(maxima[-1], np.arange(0, maxima[-1].shape[1], _FAN_OUT), axis=1))
    return _DocumentTree(ids, row_of, maxima)


def _search(node: _Node, tree: _DocumentTree, level: int, docs: np.ndarray, best: _Best) -> None:
    """Follow the pairs of a query node with the nodes ``docs`` of a level; level 0 holds the documents."""
    bounds = tree.bounds(node, level, docs)
    open_ = bounds >= best.needed[node.first:node.last].min()
    if not open_.any():
        return
    docs = docs[open_]
    if level == 0 and not node.children:
        best.add(node.first, tree.ids[docs], bounds[open_])
        return
    if level:
        docs = (docs[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
        docs = docs[docs < tree.maxima[level - 1].shape[1]]
    for child in node.children or [node]:
        _search(child, tree, max(level - 1, 0), docs, best)


def _searcher(queries: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray, documents: int, terms: int, top: int):
    """Searches the rows of a task and returns the ``top`` best documents of each query among them."""
    root = _query_tree(queries, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries), top)
        for batch, part, owner, term in _terms(batches, vocabulary):
            ids = batch.column("doc_id").slice(part.first, part.n_texts)
            lengths = np.diff(part.word_offsets())
            pairs, tf = np.unique(owner * len(vocabulary) + term, return_counts=True)
            owner, term = pairs // len(vocabulary), pairs % len(vocabulary)
            m = 50 + (50 * lengths * documents) // terms
            value = (1_000_000_000 * tf) // (1000 * tf + 20 * m[owner])
            # texts that share their most telling term lie side by side, which keeps the maxima low
            telling = np.lexsort((-weights[term] * value, owner))
            first = telling[np.flatnonzero(np.diff(owner[telling], prepend=-1))]
            wanted = owner[first][~np.asarray(ids.is_null())[owner[first]]]
            order = wanted[np.argsort(term[first][np.isin(owner[first], wanted)], kind="stable")]
            place = np.full(part.n_texts, -1)
            place[order] = np.arange(len(order))
            at = place[owner]
            numbers = ids.fill_null(0).to_numpy(zero_copy_only=False)[order]
            for low in range(0, len(order), _DOCS):
                inside = (at >= low) & (at < low + _DOCS)
                tree = _document_tree(numbers[low:low + _DOCS], at[inside] - low, term[inside], value[inside], len(vocabulary))
                _search(root, tree, _LEVELS, np.zeros(1, dtype=np.int64), best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), [len(i) for i in best.ids])), pa.array(np.concatenate(best.ids)),
             pa.array(np.concatenate(best.scores))], ["query", "doc_id", "score"])

    return search


def _query_blocks(queries: DataFrame, id_column: str, block_terms: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """The queries in blocks of at most ``block_terms`` terms (or one query): their ids and the hashes of their terms.

    Queries that share their most telling looking term, the longest, follow one another.
    """
    ids, terms, size = [], [], 0
    rows = queries.groupBy(id_column).agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    longest = F.array_max(F.transform(F.split("text", r"[^\p{L}0-9]+"), lambda w: F.struct(F.length(w), w)))
    for row in rows.sort(longest, id_column).toLocalIterator():
        part = next(slices(pa.array([row["text"]], pa.string()), _BETWEEN, lower=True))
        hashes = np.unique(part.hashes())
        if ids and size + len(hashes) > block_terms:
            yield ids, terms
            ids, terms, size = [], [], 0
        if len(hashes):
            ids.append(row[id_column])
            terms.append(hashes)
            size += len(hashes)
    if ids:
        yield ids, terms


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_terms: int = QUERY_BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents with the highest scores for each query.

    ``docs`` has ``doc_id`` (an integer) and ``text``; ``queries`` has ``item_id`` and ``text``.  Terms are runs
    of letters, digits and non-ASCII characters, A-Z in lower case.  A document scores, for each distinct
    term of the query that it holds, the term's weight (the rarer, the higher) times a value that grows with the
    term's share of the text.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are
    ranked by ``doc_id``, and documents without a term of the query are left out.

    Queries are taken in blocks of ``block_terms`` terms, each of which is one search over all documents.  Rows that
    share an ``item_id`` form one query.  A null text has no terms.  A document without an id counts in the
    statistics but is not returned; rows that repeat an id are ranked each by its own text.
    """
    spark = docs.sparkSession
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    texts, found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), []
    for ids, terms in _query_blocks(queries.select("item_id", "text"), "item_id", block_terms):
        vocabulary = np.unique(np.concatenate(terms))
        counts = dict(texts.select("text").mapInArrow(_counter(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents, total = counts.pop(-2, 0), counts.pop(-1, 0)
        if not total:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(vocabulary))])
        numbers = [np.searchsorted(vocabulary, t) for t in terms]
        results = texts.mapInArrow(_searcher(numbers, vocabulary, weights, documents, total, top), "query long, doc_id long, score long")
        best = top_k(results, ["query"], [F.desc("score"), F.col("doc_id")], top)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found.append(saved(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")))
    out = spark.createDataFrame([], schema)
    for part in found:
        out = out.union(part)
    return out


def ranked_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best ``documents`` for every item of ``benchmark``."""
    return rank_documents(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
