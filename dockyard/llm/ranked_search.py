"""Ranked word search: the best documents of a corpus for each query text.

Queries are taken in blocks of a bounded size, and each block is one pass over the
documents. First every document is reduced to how often it holds the block's terms.
A task then turns the documents of a batch into one list for each term, the largest
impacts first, and reads the lists of a query from the top, all at the same pace
(NRA, no random access). What has been read gives each document a lower bound, and
the next entry of each list that hasn't shown the document gives an upper one.
Reading goes on until no document whose score is still open can reach the last place,
ties included, so the scores returned are final. The best of all tasks are ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.lexicon import ranges
from dockyard.llm.tables import read_table, stored

#: Characters of queries that are searched for together.
BLOCK_CHARS = 5_000_000
#: Documents times terms of the longest query that a task keeps bounds for at once.
BOUND_CELLS = 16_000_000
#: Entries first read from each list; every further read is twice as long.
FIRST_READ = 128
NO_ID = (1 << 63) - 1

#: Letters and digits stay, the latter and all non-ASCII bytes as they are; the rest separates terms.
_LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order, A to Z in lower case; null has none."""
    return (text or "").encode().translate(_LOWERED).split()


def _query_blocks(queries: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """The queries with a term as (item_id, terms), in blocks of a bounded size."""
    block, size = [], 0
    for item_id, text in queries.select("item_id", "text").distinct().toLocalIterator():
        if terms := sorted(set(terms_of(text))):
            if block and size + len(text) > block_chars:
                yield block
                block, size = [], 0
            block.append((item_id, terms))
            size += len(text)
    yield block


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, its length in terms, and the ``numbers`` it holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py())
                held = Counter(map(shared.value.get, found))
                held.pop(None, None)
                lengths.append(len(found))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])
    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<long>")
    return counted.where("n_terms > 0")


class ImpactLists:
    """The lists of a batch of documents, one for each term, largest impacts first."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.ends = np.cumsum(np.bincount(terms, minlength=n_terms))
        self.starts = np.concatenate(([0], self.ends[:-1]))

    def search(self, terms: np.ndarray, weights: np.ndarray, size: int,
               scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``size`` documents of this batch and those found before (``scores``, ``ids``)."""
        read, ends = self.starts[terms], self.ends[terms]
        lower = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(self.ids), len(terms)))
        step = FIRST_READ
        while True:
            length = np.minimum(ends - read, step)
            places, which = ranges(read, length), np.repeat(np.arange(len(terms)), length)
            docs = self.docs[places]
            np.add.at(lower, docs, weights[which] * self.impacts[places])
            seen[docs, which] = 1
            read, step = read + length, step * 2
            ahead = np.zeros(len(terms))
            ahead[read < ends] = (weights * self.impacts[np.minimum(read, len(self.impacts) - 1)])[read < ends]
            known = np.concatenate((scores, lower))
            least = max(1, np.partition(known, -size)[-size]) if len(known) >= size else 1
            more = ahead.sum() - seen @ ahead  # exact: whole numbers far below 2 to the power of 53
            if not np.any((more > 0) & (lower + more >= least)):
                break
        found = lower >= least
        scores, ids = np.concatenate((scores, lower[found])), np.concatenate((ids, self.ids[found]))
        best = np.lexsort((ids, -scores))[:size]
        return scores[best], ids[best]


def _rank_block(docs: DataFrame, block: list[tuple], item_type: str, size: int) -> DataFrame:
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
    vectors = stored(term_vectors(docs, numbers), "term-vectors")
    n_docs, n_all = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n  # one row for each term of the block at most
    weights = np.floor(1000 * np.log((2 * (n_docs or 0) + 2) / (2 * holders + 1))).astype(np.int64)
    queries = [np.array([numbers[t] for t in terms]) for _, terms in block]
    longest = max(map(len, queries), default=1)
    shared = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        most = max(1, BOUND_CELLS // longest)
        for whole in batches:
            for batch in (whole.slice(at, most) for at in range(0, len(whole), most)):
                sizes = batch["terms"].value_lengths().to_numpy()
                owners = np.repeat(np.arange(len(batch)), sizes)
                counts = batch["counts"].flatten().to_numpy()
                length = 50 + 50 * batch["n_terms"].to_numpy() * n_docs // n_all
                lists = ImpactLists(batch["doc_id"].fill_null(NO_ID).to_numpy(), owners,
                                    batch["terms"].flatten().to_numpy(),
                                    1_000_000_000 * counts // (1000 * counts + 20 * length[owners]), len(weights))
                if len(owners):
                    best = [lists.search(terms, weights[terms], size, *found)
                            for terms, found in zip(queries, best)]
        of = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        ids = np.concatenate([none, *(ids for _, ids in best)])
        yield pa.record_batch([pa.array(of, pa.int32()), pa.array(ids, mask=ids == NO_ID),
                               pa.array(np.concatenate([none, *(scores for scores, _ in best)]))],
                              ["item", "doc_id", "score"])
    found = vectors.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                  f"item int, item_id {item_type}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = 50,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """item_id, rank, doc_id and score of the ``size`` best documents of each query.

    ``docs`` has doc_id (a whole number) and text, ``queries`` has item_id and text; other
    columns aren't read. Fewer documents come back where fewer share a term with the query, and
    none for a query without terms. Equal scores rank by ascending doc_id, documents without an
    id last. Rows of documents repeated under one id are ranked each on its own; rows of queries
    equal in both columns are one query, different texts under one item_id are two.
    """
    item_type = queries.schema["item_id"].dataType.simpleString()
    blocks = [_rank_block(docs, block, item_type, size) for block in _query_blocks(queries, block_chars)]
    ranked = blocks[0]
    for block in blocks[1:]:
        ranked = ranked.unionByName(block)
    return ranked


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each item of the benchmark."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
