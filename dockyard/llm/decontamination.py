"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Benchmark items and documents are reduced to their words: ASCII letters in
lower case, digits and everything outside ASCII; all else separates words. A
benchmark passage is ``window`` consecutive words of an item, or the whole item
when it is shorter. All passages go into one automaton, which reads each
document once; the words it hits are mapped back to the original text.

The automaton reads each word as three letters, so a passage of ten words takes at most 30
of its nodes. It is held by every Python worker, so its size is bounded: passages are
taken in blocks of ``block_nodes`` nodes, about 50 bytes each. An ordinary benchmark is one block.
With more, every block is one pass over the documents, and what all passes found
is put together for each document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import read_table, stored

WINDOW = 10
BLOCK_NODES = 4_000_000
#: Letters that stand for a word.
LETTERS = 3

#: Upper-case ASCII letters to lower case, other ASCII but digits and letters to a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                  else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS_TYPE = ("n_words long, n_hit long, items array<string>, "
             "spans array<struct<start:int,end:int>>")
HITS_COLUMNS = ["n_words", "n_hit", "items", "spans"]
#: Runs of hit words, the end exclusive, and the items they come from.
FOUND_TYPE = "runs array<array<int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The normalised words; none for a null text."""
    return (text or "").encode().translate(_TO_WORDS).split()


def word_letters(words: set[bytes]) -> dict[bytes, str]:
    """A text of LETTERS characters for each word.

    Each place has letters of its own, so a passage is only found where a word begins. There are as few
    as will do, since the automaton looks through a node's letters one by one.
    """
    base = 1
    while base ** LETTERS < len(words):
        base += 1
    return {word: "".join(chr(1 + place * base + n // base ** place % base) for place in range(LETTERS))
            for n, word in enumerate(sorted(words))}


class Scanner:
    """The automaton of a block of benchmark items."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int = WINDOW):
        split = [(item_id, words_of(text)) for item_id, text in items]
        self.letters = word_letters({w for _, words in split for w in words})
        holders: dict[str, set[str]] = defaultdict(set)
        for item_id, words in split:
            item, length = self.written(words), LETTERS * min(window, len(words))
            for i in range(0, len(item) - length + 1 if item else 0, LETTERS):
                holders[item[i:i + length]].add(item_id)
        self.automaton = ahocorasick.Automaton()
        while holders:
            passage, ids = holders.popitem()
            self.automaton.add_word(passage, (len(passage) // LETTERS, tuple(ids)))
        if self.letters:
            self.automaton.make_automaton()

    def written(self, words: list[bytes]) -> str:
        return "".join(map(self.letters.get, words, repeat(chr(0) * LETTERS)))

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """The runs of words inside benchmark passages, and the items these come from."""
        ranges, items = [], set()
        for last, (length, ids) in self.automaton.iter(self.written(words)) if self.letters else ():
            end = last // LETTERS + 1
            ranges.append((end - length, end))
            items.update(ids)
        return merged_runs(ranges, len(words)), items


@lru_cache(maxsize=1)
def _scanner(block: tuple[tuple[str, str], ...], window: int) -> Scanner:
    return Scanner(block, window)


def merged_runs(ranges: list, n_words: int) -> np.ndarray:
    """The words that any of the ranges covers, as runs (first, end)."""
    starts, ends = np.array(ranges, int).reshape(-1, 2).T
    steps = np.zeros(n_words + 1, int)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    covered = (np.cumsum(steps) > 0).astype(np.int8)  # the last place is never covered
    return np.flatnonzero(np.diff(covered, prepend=0)).reshape(-1, 2)


def _hits(text: str | None, n_words: int, runs: np.ndarray, items: set[str]) -> tuple:
    """A document's row of HITS_TYPE; the spans are code point ranges of the original text."""
    words = [m.span() for m in _WORD.finditer(text)] if len(runs) else []
    return (n_words, int((runs[:, 1] - runs[:, 0]).sum()), sorted(items),
            [{"start": words[a][0], "end": words[b - 1][1]} for a, b in runs])


def _blocks(benchmark: DataFrame, window: int, block_nodes: int) -> Iterator[tuple[tuple[str, str], ...]]:
    """The benchmark's items in blocks of a bounded size, one at a time on the driver.

    A very long item is cut into pieces that together have all its passages.
    """
    step, block, size = max(1, block_nodes // (LETTERS * window)), [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    for item_id, text in rows.toLocalIterator():
        words = words_of(text)
        for start in range(0, max(bool(words), len(words) - window + 1), step):
            piece = words[start:start + step + window - 1]
            nodes = LETTERS * max(1, len(piece) - window + 1) * min(window, len(piece))
            if block and size + nodes > block_nodes:
                yield tuple(block)
                block, size = [], 0
            block.append((item_id or "", b" ".join(piece).decode()))
            size += nodes
    yield tuple(block)


def _found_in_passes(rows: DataFrame, blocks: list[Broadcast], window: int) -> DataFrame:
    """(row_id, runs, items) of the documents hit by any block; each block is one pass."""
    def of_block(block: Broadcast) -> DataFrame:
        def find(texts: pd.Series) -> pd.DataFrame:
            scanner = _scanner(block.value, window)
            found = [scanner.find(words_of(t)) for t in texts]
            return pd.DataFrame({"runs": [r.tolist() for r, _ in found], "items": [list(i) for _, i in found]})
        found = rows.select("row_id", F.pandas_udf(find, FOUND_TYPE)("doc.text").alias("found"))
        return stored(found.select("row_id", "found.*").where(F.size("runs") > 0), "benchmark-block")
    return reduce(DataFrame.unionByName, map(of_block, blocks)).groupBy("row_id").agg(
        F.flatten(F.collect_list("runs")).alias("runs"), F.flatten(F.collect_set("items")).alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: word counts, items found, spans in the text.

    A null or empty text has no words and no hits; items without words match
    nothing; an item without an id counts under the empty id.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark, window, block_nodes)]
    if len(blocks) == 1:
        def scan(texts: pd.Series) -> pd.DataFrame:
            scanner = _scanner(blocks[0].value, window)
            split = ((t, words_of(t)) for t in texts)  # one text at a time
            return pd.DataFrame([_hits(t, len(w), *scanner.find(w)) for t, w in split], columns=HITS_COLUMNS)
        return docs.withColumn("benchmark_hits", F.pandas_udf(scan, HITS_TYPE)("text"))

    def put_together(texts: pd.Series, runs: pd.Series, items: pd.Series) -> pd.DataFrame:
        hits = []
        for text, ranges, ids in zip(texts, runs, items):
            n_words = len(words_of(text))
            ranges = [] if ranges is None else [tuple(r) for r in ranges]
            hits.append(_hits(text, n_words, merged_runs(ranges, n_words), set() if ids is None else set(ids)))
        return pd.DataFrame(hits, columns=HITS_COLUMNS)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("doc")),
                  "documents")
    found = rows.join(_found_in_passes(rows, blocks, window), "row_id", "left")
    hits = F.pandas_udf(put_together, HITS_TYPE)("doc.text", "runs", "items")
    return found.select("doc", hits.alias("benchmark_hits")).select("doc.*", "benchmark_hits")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    found = hits.select("doc_id", "benchmark_hits.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, whole rows as they came; null text has none."""
    hits = benchmark_hits(docs.select(F.struct(*docs.columns).alias("doc"), "text"), benchmark)
    return hits.where("benchmark_hits.n_hit = 0").select("doc.*")
