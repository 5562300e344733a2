"""Hard negatives against a search through all rows in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockyard.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, score string"


def vectors() -> list[tuple]:
    """Rows in clusters, many equal ones, short, long, zero and unusable ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.2).tolist(), i % 4) for i in range(900)]
    rows += [(1000 + i, rows[12][1], i % 3) for i in range(300)]
    rows += [(2000, [0.0] * 8, 1), (2010, [50.0] * 8, 2), (2020, [1.0, 1.0], 2), (2030, [], 2), (2040, [-1.0] * 8, 9)]
    rows += [(2050, None, 1), (2060, [1.0, None], 1), (2070, [math.nan] * 8, 1), (2080, [math.inf] * 8, 1),
             (2090, [1.0] * 8, None), (12, rows[12][1], 0)]
    return rows


def expected(rows: list[tuple]) -> set[tuple]:
    usable = [(i, np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))])).astype(int), label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ vector), i, other) for i, v, other in usable)
        for positive, positive_id, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            negatives = [r for r in ranked if r[2] != label and -30 * positive <= -100 * r[0] <= -90 * positive]
            found |= {(anchor, positive_id, rank, i, -positive, -score)
                      for rank, (score, i, _) in enumerate(negatives[:10], 1)}
    return found


@pytest.mark.parametrize("cells", [2_000_000, 300])
def test_equals_a_search_through_all_rows(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", cells)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 200 if cells == 300 else 2048)
    rows = [r for r in vectors() if cells > 300 or r[0] % 10 or r[0] % 200 == 0]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert set(map(tuple, found)) == expected(rows) and len(found) == len(expected(rows))


def test_bounds_hold_for_all_rows_below_a_node():
    matrix = np.array([np.floor(256 * np.array(v)) for _, v, _ in vectors()[:900]])
    tree = hard_negatives.CoverTree(matrix)
    assert sorted(tree.order) == list(range(900)) and not tree.leaf[0]

    def rows_below(node: int) -> list[int]:
        if tree.leaf[node]:
            return list(tree.order[tree.starts[node]:tree.ends[node]])
        return [row for below in range(*tree.below[node]) for row in rows_below(below)]
    for query in (matrix[3], -matrix[8], np.ones(8)):
        low, high = tree.bounds(0, len(tree.radii), query)
        for node in range(len(tree.radii)):
            scores = matrix[rows_below(node)] @ query
            assert low[node] <= scores.min() and scores.max() <= high[node]


def test_search_skips_clusters_outside_the_window(monkeypatch):
    matrix = np.array([np.floor(256 * np.array(v)) for _, v, _ in vectors()[:900]])
    block = hard_negatives.Block.of(np.arange(900), np.arange(900) % 4, matrix)
    looked_at, bounds = [], hard_negatives.CoverTree.bounds
    monkeypatch.setattr(hard_negatives.CoverTree, "bounds", lambda self, first, last, query: (
        looked_at.append(last - first), bounds(self, first, last, query))[1])
    anchor = hard_negatives.Anchor(0, 0, matrix[0], [])
    block.search(anchor, True, [hard_negatives.Best(*hard_negatives.EVERYTHING, 5)])
    assert sum(looked_at) < len(block.tree.radii) / 2


def test_no_rows(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).count() == 0
