"""Ranked search against a score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickerlake.llm import signatures


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, top=20):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(w for _, c in counts for w in c)
    n, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m, score = 75 + 25 * sum(c.values()) * n // max(1, length), 0
            for w in terms(text):
                if c[w]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m))
            if score:
                scored.append((-score, doc is None, doc or 0))
        found += [(item, r + 1, None if none else doc, -score) for r, (score, none, doc) in enumerate(sorted(scored)[:top])]
    return Counter(found)


@pytest.fixture(scope="module")
def items(texts):
    pick = random.Random(7)
    some = [" ".join(pick.choice([t for t in texts if t]).split()[:30]) for _ in range(20)]
    return [*enumerate(some), (50, None), (51, "&%"), (52, "nowhere"), (53, "the the the THE w1"), (None, "one two"), (54, "one"), (54, "one")]


@pytest.mark.parametrize("small", [False, True])
def test_search(spark, documents, texts, items, small, monkeypatch):
    if small:
        for name, value in {"BLOCK_DOCS": 16, "BATCH_TERMS": 3000, "STEP": 2, "PIECE": 3, "SPARE": 1}.items():
            monkeypatch.setattr(signatures, name, value)
    frame = spark.createDataFrame(items, "item_id long, text string").repartition(4)
    found = signatures.search(documents, frame)
    assert Counter(map(tuple, found.collect())) == plain_search([(i * 3, t) for i, t in enumerate(texts)], items)


def test_rows_without_an_id_of_their_own_and_empty_tables(spark):
    docs = [(None, "a b"), (2**60 + 1, "a"), (7, "a"), (7, "a"), (None, None), (8, "c c c")]
    items = [(1, "a"), (2, "c b")]
    frame, wanted = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, signatures.search(frame, wanted, top=3).collect())) == plain_search(docs, items, 3)
    assert signatures.search(frame.limit(0), wanted).count() == signatures.search(frame, wanted.limit(0)).count() == 0


def test_rows_of_the_index_stay_small(documents, scratch, monkeypatch):
    monkeypatch.setattr(signatures, "BLOCK_DOCS", 16)
    rows = signatures.build_index(documents, f"file:{scratch}/index").collect()
    assert len(rows) > 10 and max(len(v) for r in rows for v in r if isinstance(v, (bytes, bytearray, str))) < 500


def test_no_document_exceeds_its_bound():
    pick = np.random.default_rng(2)
    known = np.sort(pick.integers(1, 2**63, 300, np.uint64))
    docs = [np.unique(pick.choice(known[:200], pick.integers(1, 400)), return_counts=True) for _ in range(50)]
    sizes = np.array([c.sum() for _, c in docs])
    row = signatures._block(np.arange(50), np.ones(50, bool), sizes, docs, 64)
    block = signatures.Block(row, known, 50, int(sizes.sum()))
    for _ in range(50):
        some = np.unique(pick.integers(0, 300, 12))
        weights = pick.integers(0, 9000, len(some))
        assert (block.bounds(some, weights) >= block.scores(np.arange(50), some, weights)).all()
