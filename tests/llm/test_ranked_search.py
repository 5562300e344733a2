"""Ranked search against scores computed one by one in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dockyard.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "text string, doc_id int, rank int, score string"


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranking(docs: list[tuple], queries: list[tuple], size: int) -> list[tuple]:
    held = [(i, counted(text)) for i, text in docs if counted(text)]
    total, holders = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    rows = []
    for item_id, text in set(queries):
        found = []
        for doc_id, counts in held:
            length = 50 + 50 * counts.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * length)) for t in counted(text) if counts[t])
            if score:
                found.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, _, doc_id) in enumerate(sorted(found)[:size], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # ties across the last place
    docs += [(500, None), (501, ""), (502, " .-_ "), (None, docs[7][1]), (7, docs[7][1]), (503, "É é W1" * 60_000)]
    queries = [(str(i), " ".join(rng.choices(words, k=12)) + ", É!") for i in range(8)]
    queries += [("7", docs[7][1]), ("7", docs[7][1]), ("7", "W2"), ("x", None), ("y", "unheard"), (None, "w1 é")]
    return docs, queries


@pytest.mark.parametrize(("block_chars", "cells", "first_read"), [(5_000_000, 16_000_000, 128), (300, 400, 2)])
def test_equals_scores_computed_one_by_one(spark, corpus, monkeypatch, block_chars, cells, first_read):
    monkeypatch.setattr(ranked_search, "BOUND_CELLS", cells)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    docs, queries = corpus
    frame = spark.createDataFrame([(text, i, 1, "x") for i, text in docs], DOCS)
    items = spark.createDataFrame([(*q, 5) for q in queries], "item_id string, text string, doc_id int")
    found = ranked_search.rank_documents(frame, items, 20, block_chars).collect()
    assert sorted(map(tuple, found), key=repr) == ranking(docs, queries, 20)


def test_reading_stops_before_the_lists_end(monkeypatch):
    """One rare term decides: of the long list only the top is read."""
    n, lengths = 100_000, []
    monkeypatch.setattr(ranked_search, "ranges", lambda starts, sizes: (
        lengths.append(sizes.sum()), np.concatenate([np.arange(a, a + b) for a, b in zip(starts, sizes)]))[1])
    impacts = np.concatenate([np.linspace(900, 1, n).astype(np.int64), [1000]])
    terms = np.concatenate([np.zeros(n, np.int64), [1]])
    lists = ranked_search.ImpactLists(np.arange(n), np.concatenate([np.arange(n), [0]]), terms, impacts, 2)
    none = np.zeros(0, np.int64)
    scores, ids = lists.search(np.array([0, 1]), np.array([1, 5000]), 1, none, none)
    assert (ids.tolist(), scores.tolist()) == ([0], [5_000_900]) and sum(lengths) < 1000


def test_no_documents_or_no_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs, items).select("rank", "doc_id").collect() == [(1, 1)]
