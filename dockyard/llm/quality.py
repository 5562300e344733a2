"""A text quality classifier: naive Bayes features, a linear model with hinge loss.

A text is described by which n-grams occur in it: runs of four bytes, and runs
of three words marked only as "same as the word before" or not, which show
text that repeats itself. Each n-gram's indicator is scaled by its log-count
ratio, the logarithm of how much likelier the n-gram is in good texts than in
bad ones; a support vector machine is then fitted on the scaled vectors by dual
coordinate descent. A logistic curve fitted on texts the model didn't learn
from turns its margins into scores from 0 to 1.

Fitting uses a bounded sample of the labelled rows (``sample_rows``, those with
the smallest id hashes). It runs inside one Spark task; only the finished model, a fixed number
of weights, goes to the driver and from there to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import read_table

SAMPLE_ROWS = 8000
#: Hash slots for n-grams of bytes; the slots after them hold the repetition patterns.
BYTE_SLOTS = 1 << 18
REPEAT_SLOTS = 8
SLOTS = BYTE_SLOTS + REPEAT_SLOTS
PENALTY = 1.0
SWEEPS = 12
ACCEPTED = 0.7
#: Labels of one document in four are kept back for measuring.
FOLDS, HELD_OUT_FOLD = 4, 2


class Model(NamedTuple):
    """Log-count ratios, weights, and the curve from a margin to a score."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        return float(logistic(self.slope * self.margin(features(text)) + self.offset))

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row] @ unit(self.ratios[row]))


def features(text: str | None) -> np.ndarray:
    """The slots of the n-grams that occur in a text, sorted; none for null or empty text."""
    data = (text or "").encode()
    units = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = units[3:] << 24 | units[2:-1] << 16 | units[1:-2] << 8 | units[:-3] if len(data) > 3 else units
    present = np.zeros(SLOTS, bool)
    present[(grams * np.uint32(2654435761)) >> np.uint32(14)] = True
    words = data.split()
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), np.int64, max(0, len(words) - 1))
    if len(same) > 2:
        present[BYTE_SLOTS + (same[2:] * 4 + same[1:-1] * 2 + same[:-2])] = True
    return np.flatnonzero(present).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per slot, log of its share among good texts over its share among bad ones, smoothed."""
    def share(members: np.ndarray) -> np.ndarray:
        counts = np.ones(SLOTS)
        for i in np.flatnonzero(members):
            counts[rows[i]] += 1
        return counts / counts.sum()
    return np.log(share(good) / share(~good))


def unit(values: np.ndarray) -> np.ndarray:
    return values / max(np.sqrt(values @ values), 1e-9)


def logistic(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_margin(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Ratios and weights by dual coordinate descent on the squared hinge loss.

    Vectors are scaled to length one, so long texts weigh no more than short
    ones, and both classes count alike whatever their sizes.
    """
    ratios = log_count_ratios(rows, good)
    values = [unit(ratios[r]).astype(np.float32) for r in rows]
    sign = np.where(good, 1.0, -1.0)
    cost = PENALTY * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, dual, ridge = np.zeros(SLOTS), np.zeros(len(rows)), 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(SWEEPS):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i]) - 1 + ridge[i] * dual[i]
            new = max(0.0, dual[i] - slope / (values[i] @ values[i] + ridge[i]))
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return Model(ratios, weights, 1.0, 0.0)


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a good text.

    Targets are drawn in a little from 0 and 1, so that classes which the
    margin separates wholly still give a finite curve.
    """
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.column_stack((margins, np.ones(len(margins)))), np.zeros(2)
    for _ in range(50):
        chance = logistic(inputs @ curve)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, inputs.T @ (chance - target)), -5, 5)
    return float(curve[0]), float(curve[1])


def fit(texts: list[str | None], good: np.ndarray) -> Model:
    """The model of labelled texts; with one class only, every text gets that class's share."""
    if not 0 < good.sum() < len(good):
        share = (good.sum() + 1) / (len(good) + 2)
        zeros = np.zeros(SLOTS)
        return Model(zeros, zeros, 0.0, float(np.log(share / (1 - share))))
    rows = [features(t) for t in texts]
    fold = np.arange(len(rows)) % 3
    margins = np.zeros(len(rows))
    for k in range(3):
        learn, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if 0 < good[learn].sum() < len(learn):
            part = fit_margin([rows[i] for i in learn], good[learn])
            margins[rest] = [part.margin(rows[i]) for i in rest]
    return fit_margin(rows, good)._replace(**dict(zip(("slope", "offset"),
                                                      fit_curve(margins, good))))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, never those held out.

    Labels that are null, and ids that are null, are left out. The sample is
    those ids with the smallest hashes, so it doesn't depend on how rows are
    stored. An id labelled twice counts with its smaller label.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                         & ~held_out(F.col("doc_id")))
    sample = (known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # The sample's size is bounded by its limit: ids and labels of sample_rows rows.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(F.lit(0).alias("model"), "doc_id", "text", "quality"))

    def fit_rows(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
        model = fit(list(part["text"]), part["quality"].to_numpy() == 1)
        return pd.DataFrame({"ratios": [model.ratios.astype("<f4").tobytes()],
                             "weights": [model.weights.astype("<f4").tobytes()],
                             "slope": [model.slope], "offset": [model.offset]})
    fitted = rows.groupBy("model").applyInPandas(
        fit_rows, "ratios binary, weights binary, slope double, offset double").collect()
    if not fitted:
        return fit([], np.zeros(0, bool))
    row = fitted[0]
    return Model(np.frombuffer(row.ratios, "<f4"), np.frombuffer(row.weights, "<f4"),
                 row.slope, row.offset)


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score``, from the text alone; null counts as empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")
    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored ``ACCEPTED`` or more, whole rows as they came."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return with_quality(rows, fit_quality(docs, labels)).where(F.col("score") >= ACCEPTED).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its score, and the class at 0.7."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
