"""Hard negatives for contrastive training: near rows of another label, but not too near.

For each anchor the best rows of its own label by inner product are its positives. Its
negatives for a positive are the best rows of other labels whose score lies in a window
below that of the positive.

Candidates are kept in blocks, each with a cover tree. One more component gives all rows
of a block the same length, so that the inner product with an anchor depends on the
angle alone. Each node knows the largest angle between its centre and a row below it, at
every level, and this bounds the scores below from both sides. An anchor descends from the
most promising node on, skips nodes outside its windows, and scores the rows of the
leaves exactly in whole numbers. Anchors come in blocks of a bounded size, and each is a
pass over the candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.lexicon import ranges
from dockyard.llm.tables import stored

#: Vector components are rounded down to whole parts of this size.
PARTS = 256
#: Rows under one cover tree, and those that a node must have to be divided further.
TREE_ROWS, LEAF_ROWS = 2048, 8
#: How much smaller the angle of a node is than that of its parent.
SHRINK = 2.0
#: Rows of a node within this angle are as good as equal.
SAME_ANGLE = 1e-6
#: Vector components of anchors that are searched for together.
BLOCK_CELLS = 2_000_000
EVERYTHING = (-(1 << 62), 1 << 62)


def _angle(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


class CoverTree:
    """The nodes of all levels, those below one node side by side, and the rows in the order of the leaves."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors * vectors).sum(axis=1)
        self.length = float(np.sqrt(norms.max(initial=0)))
        rest = np.sqrt(np.maximum(self.length ** 2 - norms, 0))
        cosines = vectors @ vectors.T
        cosines += np.outer(rest, rest)
        cosines /= self.length ** 2 or 1
        # Per node: its centre, the angle that covers its rows, its nodes below, its rows if it is a leaf.
        centres, radii, below, spans, order = [], [], [], [], [np.zeros(0, np.int64)]
        nodes, placed = [np.arange(len(vectors))] if len(vectors) else [], 0
        for rows in nodes:  # grows while it is read
            centres.append(rows[0])
            radii.append(_angle(cosines[rows[0], rows].min()) if len(rows) > 1 else 0.0)
            first = len(nodes)
            if len(rows) > LEAF_ROWS and radii[-1] > SAME_ANGLE:
                least = np.cos(radii[-1] / SHRINK)
                among = cosines if len(rows) == len(vectors) else cosines[np.ix_(rows, rows)]
                alone = np.count_nonzero(among >= least, axis=1) < 2
                nodes.extend(rows[alone, None])
                left = rows[~alone]
                while len(left):
                    near = cosines[left[0], left] >= least
                    near[0] = True
                    nodes.append(left[near])
                    left = left[~near]
                spans.append((placed, placed))
            else:
                order.append(rows)
                spans.append((placed, placed := placed + len(rows)))
            below.append((first, len(nodes)))
        self.order, self.below = np.concatenate(order), below
        self.centres, self.radii = vectors[centres], np.array(radii)
        self.starts, self.ends = np.array(spans, np.int64).reshape(-1, 2).T
        self.leaf = self.ends > self.starts

    def bounds(self, first: int, last: int, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that a row below each of these nodes can have."""
        low = self.centres[first:last] @ anchor
        high, wide = low.copy(), np.flatnonzero(self.radii[first:last])
        reach = self.length * float(np.sqrt(anchor @ anchor))
        angle, radius = _angle(low[wide] / (reach or 1)), self.radii[first:last][wide]
        slack = 1 + 1e-6 * reach  # for rounding in the angles
        low[wide] = np.cos(np.minimum(angle + radius, np.pi)) * reach - slack
        high[wide] = np.cos(np.maximum(angle - radius, 0)) * reach + slack
        return low, high


class Best:
    """The best rows found so far whose score lies in a window; equal scores go by id."""

    def __init__(self, low: int, high: int, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores = self.ids = np.zeros(0, np.int64)

    def least(self) -> int:
        """The least score with which a further row can still count."""
        return self.low if len(self.scores) < self.size else int(self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
            best = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[best], ids[best]


@dataclass
class Anchor:
    """A row to search for: its whole-number vector, and the windows of scores that it looks in."""

    vec_id: int
    label: int
    vector: np.ndarray
    windows: list[tuple[int, int]]


@dataclass
class Block:
    """Candidates in the order of their cover tree."""

    tree: CoverTree
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Block:
        tree = CoverTree(vectors)
        return cls(tree, ids[tree.order], labels[tree.order], vectors[tree.order])

    def search(self, anchor: Anchor, same_label: bool, windows: list[Best]) -> None:
        """Adds the rows of this block to ``windows``: others of the anchor's label, or of other labels."""
        if same_label and anchor.label not in self.labels:
            return
        tree, query = self.tree, np.zeros(self.vectors.shape[1])
        n = min(len(query), len(anchor.vector))
        query[:n] = anchor.vector[:n]
        waiting = [(-np.inf, 0, 1)] if len(self.ids) else []
        while waiting:
            upper, first, last = heapq.heappop(waiting)
            least, most = min(w.least() for w in windows), max(w.high for w in windows)
            if -upper < least:
                break
            low, high = tree.bounds(first, last, query)
            useful = first + np.flatnonzero((high >= least) & (low <= most))
            leaves = useful[tree.leaf[useful]]
            sizes = tree.ends[leaves] - tree.starts[leaves]
            rows, scores = ranges(tree.starts[leaves], sizes), np.repeat(low[leaves - first], sizes)
            fits = self.labels[rows] == anchor.label
            fits = np.flatnonzero(fits & (self.ids[rows] != anchor.vec_id) if same_label else ~fits)
            if len(fits):
                rows, scores, wide = rows[fits], scores[fits], np.repeat(tree.radii[leaves] > 0, sizes)[fits]
                scores[wide] = self.vectors[rows[wide]] @ query
                for window in windows:
                    window.add(scores.astype(np.int64), self.ids[rows])
            for node in useful[~tree.leaf[useful]]:
                heapq.heappush(waiting, (-high[node - first], *tree.below[node]))


def whole_vector(embedding: Column) -> Column:
    """The components in whole parts of 1/256, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * PARTS))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and whole-number vector of the rows without a null or non-finite value."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_vector(F.col("embedding")).alias("vector"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.repeat(np.arange(len(sizes)), sizes), ranges(np.zeros_like(sizes), sizes)] = column.flatten().to_numpy()
    return matrix


def best_rows(candidates: DataFrame, anchors: list[Anchor], same_label: bool, size: int) -> DataFrame:
    """anchor_id, window, vec_id, score and rank of the best ``size`` candidates in each anchor's windows."""
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[Best(*window, size) for window in anchor.windows] for anchor in shared.value]
        for whole in batches:
            by_label = whole.sort_by("label")  # so that a tree holds few labels
            for batch in (by_label.slice(at, TREE_ROWS) for at in range(0, len(whole), TREE_ROWS)):
                block = Block.of(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"]))
                for anchor, windows in zip(shared.value, found):
                    if windows:
                        block.search(anchor, same_label, windows)
        for anchor, windows in zip(shared.value, found):
            of = np.repeat(np.arange(len(windows)), [len(w.ids) for w in windows])
            if len(of):
                yield pa.record_batch([pa.array(np.full(len(of), anchor.vec_id)), pa.array(of, pa.int32()),
                                       pa.array(np.concatenate([w.ids for w in windows])),
                                       pa.array(np.concatenate([w.scores for w in windows]))],
                                      ["anchor_id", "window", "vec_id", "score"])
    best = candidates.mapInArrow(search, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label (whole numbers) and embedding; ``is_anchor`` is a condition on
    vec_id. A negative scores ``low`` to ``high`` per cent of the positive. Rows with a null
    id, label or vector, or a null or non-finite component, take no part. Equal scores go by
    ascending vec_id. An anchor is no positive of its own, nor are other rows of its id. Shorter
    vectors count as filled up with zeros. Scores are exact below 2 to the power of 53. The
    result has no rows for anchors without other rows of their label.
    """
    spark = vectors.sparkSession
    candidates = stored(usable(vectors), "vectors")
    anchors = candidates.where(is_anchor).distinct()
    cells = anchors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    n_blocks, mined = -(-cells // BLOCK_CELLS), []
    for i in range(max(n_blocks, 1)):
        # About BLOCK_CELLS numbers: the ids are dealt evenly.
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1))) == i).toLocalIterator()
        block = [Anchor(r.vec_id, r.label, np.array(r.vector, float), [EVERYTHING]) for r in part]
        nearest = best_rows(candidates, block, True, positives).orderBy("anchor_id", "rank").collect()
        scores: dict[int, list] = {}
        for row in nearest:  # at most ``positives`` for each anchor of the block
            scores.setdefault(row.anchor_id, []).append(row)
        for anchor in block:
            anchor.windows = [(-(-low * row.score // 100), high * row.score // 100)
                              for row in scores.get(anchor.vec_id, [])]
        pairs = spark.createDataFrame(
            [(row.anchor_id, row.rank - 1, row.vec_id, row.score) for row in nearest],
            "anchor_id long, window int, positive_id long, positive_score long")
        mined.append(best_rows(candidates, block, False, negatives).join(pairs, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    result = mined[0]
    for part in mined[1:]:
        result = result.unionByName(part)
    return result
