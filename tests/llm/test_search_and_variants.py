"""Ranked search, spelling variants and fingerprint groups against plain statements of their rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trendlens.llm import lexical_search, simhash, spelling

DOCS = "doc_id long, text string, score long, word string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Texts of few and many words with copies, slips, repeated ids, nulls and empty texts."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 9))) for _ in range(400)] + ["the", "of"] * 60
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 60, 300]))) for _ in range(160)]
    for text in texts[:50]:
        words = text.split()
        words[rng.randrange(len(words))] = "Changed"
        texts.append("\n ".join(words))
    texts += [None, "", " \t", "***", "THE", "the", "a" * 5000, "the " * 4000, texts[0], texts[0], "Résumés résumés RESUMES"]
    made = [(i, text, 5, "w") for i, text in enumerate(texts)]
    return [*made, made[3], (7, "another text of the same id", 1, None), (None, texts[1], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(6).persist()


def test_ranked_search_finds_the_best(spark, rows, docs):
    rng = random.Random(2)
    texts = [text for _, text, _, _ in rows if text]
    queries = [(f"q{i}", " ".join(rng.sample(texts[i * 3].split() + ["the", "absent"], k=2))) for i in range(30)]
    queries += [("q1", "of the"), (None, texts[5]), ("empty", ""), ("null", None), ("none", "?!")]
    held = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for _, text, _, _ in rows]
    n, total = sum(1 for c in held if c), sum(sum(c.values()) for c in held)
    df = Counter(t for c in held for t in c)
    terms = defaultdict(set)
    for item, text in queries:
        terms[item] |= set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    expected = set()
    for item, wanted in terms.items():
        scored = []
        for (doc_id, *_), counts in zip(rows, held, strict=True):
            m = 50 + (50 * sum(counts.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in wanted if t in counts)
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        expected |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:8], 1)}
    asked = spark.createDataFrame(queries, "item_id string, text string").withColumn("doc_id", F.lit(1))
    for block_terms in (250_000, 10):
        assert set(map(tuple, lexical_search.rank_documents(docs, asked, 8, block_terms).collect())) == expected


def test_ranked_search_without_rows(spark, docs):
    asked = spark.createDataFrame([("q", "the")], "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), asked).isEmpty()
    assert lexical_search.rank_documents(docs, asked.limit(0)).isEmpty()


def test_document_nodes_bound_their_documents():
    rng = np.random.default_rng(4)
    term, at = np.nonzero(rng.random((40, 100)) < 0.2)
    tree = lexical_search._document_tree(np.arange(100), at, term, rng.integers(1, 900, len(term)), 40)
    query = lexical_search._query_tree([np.array([1, 5]), np.array([5, 9, 30])], np.arange(40))
    exact = np.max([tree.bounds(child, 0, np.arange(100)) for child in query.children], axis=0)
    for level in (1, 2, 3):
        nodes = np.arange(100) // 8 ** level
        assert (tree.bounds(query, level, nodes) >= exact).all()


def test_spelling_variants(docs, rows, spark):
    counts = Counter()
    for doc_id, text, _, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = h % len(run)
            run = run if h % 31 else run[:at] + run[at + 1:]
            counts[run] += len(run) >= 7
    counts = {word: n for word, n in counts.items() if n >= 2}
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == set(counts.items())

    # frequencies that make chains of forms, and words that one edit apart meet only in one half
    counts |= {"mislaid": 3, "mislaied": 40, "mislaiedd": 500, "amislaiedd": 9000, "mislaie": 40, "bislaied": 40, "éislaied": 2, "mislaide": 400}
    counts |= {"letters" + "x" * 3000: 5, "letters" + "x" * 3001: 60}
    letters = set("".join(counts))

    def near(word: str) -> set[str]:
        edits = {word[:i] + word[i + 1:] for i in range(len(word))}
        if len(word) < 100:
            edits |= {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
        else:
            edits.add(word + "x")
        return (edits & counts.keys()) - {word}

    def form(word: str) -> str | None:
        best = min(near(word), key=lambda w: (-counts[w], w), default=None)
        return best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(form(word)) if form(word) else word

    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    for row in found:
        usual = form(row.word)
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            usual, root(row.word), counts[row.word], len(near(row.word)), counts.get(usual)), row.word
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).isEmpty()


def fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("task_prints", [20_000, 6])
def test_fingerprint_groups(docs, rows, monkeypatch, task_prints):
    monkeypatch.setattr(simhash, "_TASK_PRINTS", task_prints)
    prints = [fingerprint(text) for _, text, _, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((row[0], f"{p:016x}", least[g]) for row, p, g in zip(rows, prints, group, strict=True))
    assert Counter(map(tuple, simhash.simhash_groups(docs).collect())) == expected


def test_fingerprint_groups_without_rows(docs):
    assert simhash.simhash_groups(docs.limit(0)).isEmpty()


def test_trie_join_finds_all_close_fingerprints():
    rng = np.random.default_rng(3)
    far = rng.integers(0, 2**63, 200, dtype=np.uint64)
    prints = np.unique(np.concatenate([far, *(far[:80] ^ (np.uint64(1) << rng.integers(0, 64, 80, dtype=np.uint64)) for _ in range(4))]))
    a, b = simhash.close_pairs(prints, prints, True, 0, 2)
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert len(a) == len(expected)
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == expected
