"""Clusters of texts that share a passage but are partly too different to be linked, all made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from trendlens.llm import near_duplicates


def _components(labels: np.ndarray, pairs) -> set[frozenset[int]]:
    labels = np.unique(labels, return_inverse=True)[1]
    for i, j in pairs:
        labels[labels == labels[j]] = labels[i]
    return {frozenset(np.flatnonzero(labels == x).tolist()) for x in labels}


@pytest.mark.parametrize("at_once", [1 << 20, 50, 3])
def test_pairs_that_connect_a_cluster(monkeypatch, at_once):
    monkeypatch.setattr(near_duplicates, "_COUNTS_AT_ONCE", at_once)
    rng = np.random.default_rng(1)
    for trial in range(20):
        base = rng.integers(0, 10**6, 40).astype(np.uint64)
        sets = [np.unique(np.concatenate([base[rng.random(40) < 0.9], rng.integers(0, 10**6, rng.integers(0, 6)).astype(np.uint64)]))
                for _ in range(25)]
        labels, side = rng.integers(0, 20, 25), rng.random(25) < 0.5 if trial % 2 else None
        similar = {(i, j) for j in range(25) for i in range(j) if (side is None or side[i] != side[j])
                   and 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
        found = near_duplicates.connecting_pairs(sets, labels, side, 75)
        assert set(found) <= similar and len(found) < 25
        assert _components(labels, found) == _components(labels, similar)


@pytest.mark.parametrize("block", [300_000, 2_000])
def test_groups_within_texts_that_share_a_long_passage(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", block)
    rng = random.Random(4)
    base = [f"word{rng.randrange(500)}" for _ in range(120)]
    texts = []
    for _ in range(90):
        text = list(base)
        for at in rng.sample(range(120), rng.randrange(12)):
            text[at] = f"own{rng.random()}"
        texts.append(text)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    similar = [(i, j) for j in range(90) for i in range(j) if 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])]
    expected = {i: min(group) for group in _components(np.arange(90), similar) for i in group}
    assert 5 < len(set(expected.values())) < 90
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == expected
