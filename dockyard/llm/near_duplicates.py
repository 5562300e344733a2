"""Documents that share most of their word shingles, and the groups they form.

A document is the set of its distinct shingles (runs of ``words`` words), and
two documents link when the shingles they share are ``percent`` per cent of
those that either has. No pair that links is missed:

1. All shingles are put into one order, common ones last. If two sets link, they
   share some number of shingles among the first ones of both (a set's
   *prefix*). Documents whose prefix shares fewer are done; these are most.
2. Which shingles are shared is found by gathering the holders of each; the most
   common ones count as shared without that. By the same reason the rarest few
   of them suffice. All documents that hold one of these go to the cell named
   after the smallest holder. So linked documents always meet in some cell, and
   a group of near copies, which shares many shingles, meets in few.
3. In a cell, each document searches the others' inverted lists for partners
   with enough shingles in common (DivideSkip): its short lists are merged,
   and only what survives is looked up in the long ones.
4. Links are joined into components.

Documents with equal sets are one member from the start, so thousands of copies
cost no more than one. A large cell is cut into blocks and every two blocks meet in a
task of their own, so that no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.lexicon import ranges
from dockyard.llm.tables import most_frequent, read_table, stored
from dockyard.operators.components import component_roots

#: Counters that order shingles by how common they are. Sums of many shingles
#: meet in each, so only those common across the corpus stand out, at any size.
COUNTERS = 1 << 16
#: Linked sets of 100 shingles share 100 / SPARE_PART in their prefixes. A longer
#: prefix costs more to send and leaves fewer documents that share it by chance.
SPARE_PART = 10
#: Share of the documents in which very common prefix shingles are looked for, how often
#: one must occur there, and how many are kept. This decides which way a shingle is
#: handled, never whether it counts.
COMMON_SHARE, COMMON_COUNT, COMMON_SHINGLES = 0.02, 20, 100_000
#: Shingles in a block of a cell.
BLOCK_SHINGLES = 1_000_000
#: Weight of a look-up against a merged entry in choosing how many lists count as long.
LOOKUP_COST = 0.5

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct shingles, sorted.

    ASCII letters count in lower case. With fewer words than a shingle has, the
    whole text is one; without words there is none.
    """
    split = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    length = min(words, len(hashes))
    if not length:
        return hashes
    count = len(hashes) - length + 1
    mixed = np.full(count, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i:i + count]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall on each counter."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen += np.bincount(_counter(shingles(text, words)), minlength=COUNTERS)
        there = np.flatnonzero(seen)
        yield pd.DataFrame({"counter": there, "n": seen[there]})
    rows = (docs.select("text").mapInPandas(count, "counter int, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())  # at most COUNTERS rows
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"]] = rows["n"]
    return counts


def needed(size: int, percent: int) -> int:
    """The fewest shingles that a set of this size shares with a partner, and its partner's least size."""
    return -(-percent * size // 100)


def spare(size: int) -> int:
    """How many shingles linked sets share among their prefixes, if neither is smaller than ``size``."""
    return max(1, size // SPARE_PART)


def prefix(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles, common ones last, so many that a partner's prefix shares ``spare`` of them."""
    length = len(hashes) - needed(len(hashes), percent) + spare(len(hashes))
    return hashes[np.lexsort((hashes, counts[_counter(hashes)]))[:length]]


def set_id(hashes: np.ndarray) -> bytes:
    """16 bytes that name a set of shingles."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _described(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: doc_id, number of shingles, name of the set, prefix, and how much of it is shared."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)  # COUNTERS numbers

    def describe(texts: pd.Series) -> pd.DataFrame:
        # One set at a time: a batch holds thousands of texts.
        sets = (shingles(t, words) for t in texts)
        return pd.DataFrame(
            [(len(s), set_id(s), prefix(s, shared.value, percent).view(np.int64),
              spare(needed(len(s), percent))) for s in sets],
            columns=["n_shingles", "set_id", "prefix", "least_shared"])
    described = F.pandas_udf(
        describe, "n_shingles long, set_id binary, prefix array<long>, least_shared int")
    return docs.select("doc_id", described("text").alias("d")).select("doc_id", "d.*")


def _member(set_id_column: str) -> Column:
    """The first 8 bytes of a set's name, enough to choose cells by."""
    return F.conv(F.hex(F.substring(set_id_column, 1, 7)), 16, 10).cast("long")


def _common_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, n): prefix shingles so common that their holders must not meet in one task.

    They count as shared without a look at their holders. At most COMMON_SHINGLES
    rows, so every task can have them all; those left out are rare enough to gather.
    """
    seen = sets.sample(COMMON_SHARE, seed=0).select(F.explode("prefix").alias("shingle"))
    counts = seen.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON_COUNT)
    return F.broadcast(most_frequent(stored(counts, "common-shingles"), COMMON_SHINGLES))


def _cells(sets: DataFrame) -> DataFrame:
    """(member, cells): for each set that shares a prefix shingle, its cells and their blocks."""
    common = _common_shingles(sets)
    entries = sets.select("member", "n_shingles", "least_shared", F.explode("prefix").alias("shingle"))
    holders_of = Window.partitionBy("shingle")
    shared = (entries.join(common, "shingle", "left_anti")
              .select("*", F.min("member").over(holders_of).alias("first"),
                      F.max("member").over(holders_of).alias("last"),
                      F.count("*").over(holders_of).alias("n"))
              .where("first < last").drop("first", "last")
              .unionByName(entries.join(common, "shingle")))
    held = (shared.groupBy("member", "n_shingles", "least_shared")
            .agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("held"))
            .where(F.size("held") >= F.col("least_shared")))
    # Of the shared shingles a partner has least_shared too, so one of these, the rarest.
    rarest = F.slice(F.col("held.shingle"), F.lit(1), F.size("held") - F.col("least_shared") + 1)
    holders = stored(held.select("member", "n_shingles", F.explode(rarest).alias("shingle")), "holders")
    met = (holders.groupBy("shingle").agg(F.min("member").alias("cell"), F.max("member").alias("last"))
           .where("cell < last").select("shingle", "cell"))
    members = holders.join(met, "shingle").select("member", "n_shingles", "cell").distinct()
    sizes = members.groupBy("cell").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    return members.join(sizes, "cell").groupBy("member").agg(
        F.collect_list(F.struct("cell", "n_blocks")).alias("cells"))


def _meetings(docs: DataFrame, cells: DataFrame, words: int) -> DataFrame:
    """One row per set and task it takes part in, with its shingles."""
    texts = docs.join(cells, F.col("doc_id").eqNullSafe(F.col("of_id"))).select("text", "set_id", "cells")

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, name, own in zip(batch["text"], batch["set_id"], batch["cells"]):
                hashes = shingles(text, words)
                if set_id(hashes) != bytes(name):  # another text under the same id
                    continue
                for cell in own:
                    block = int.from_bytes(name[8:], "little") % cell["n_blocks"]
                    for other in range(cell["n_blocks"]):
                        rows.append((cell["cell"], min(block, other), max(block, other), block,
                                     name, hashes.tobytes()))
                        if len(rows) >= 1000:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
            yield pd.DataFrame(rows, columns=names)
    names = ["cell", "low", "high", "block", "set_id", "shingles"]
    return texts.mapInPandas(
        emit, "cell long, low int, high int, block int, set_id binary, shingles binary")


def search(sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None
           ) -> list[tuple[int, int]]:
    """Links that join all linked sets into groups, as pairs of places in ``sets``.

    Sets are taken by size, each searching those before it, which are no
    larger. So a partner must hold ``percent`` per cent of the searching set's
    shingles. Partners already in the same group aren't compared again. With
    ``blocks``, only sets of different blocks are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends, n = np.cumsum(sizes), len(sets)
    _, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    # An inverted list for each shingle, its owners in ascending order.
    entries = np.sort(token * n + owner)
    lengths = np.bincount(token)
    starts, owners = np.cumsum(lengths) - lengths, entries % n
    side = np.zeros(n, int) if blocks is None else np.asarray(blocks)[order]
    group, links = np.arange(n), []
    for i in range(1, n):
        own = token[ends[i] - sizes[i]:ends[i]]
        own = own[lengths[own] > 1]
        least = needed(int(sizes[i]), percent)
        if len(own) < least:
            continue
        n_long = min(least - 1, int(least / (LOOKUP_COST * np.log2(n) + 1)))
        own = own[np.argsort(lengths[own], kind="stable")]
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        counts = np.bincount(owners[ranges(starts[short], lengths[short])], minlength=n)[:i]
        found = np.flatnonzero((counts >= least - n_long) & (group[:i] != group[i]))
        if blocks is not None:
            found = found[side[found] != side[i]]
        if not len(found):
            continue
        wanted = long[:, None] * n + found
        places = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
        common = counts[found] + (entries[places] == wanted).sum(axis=0)
        linked = found[100 * common >= percent * (sizes[i] + sizes[found] - common)]
        for j in linked:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def _search_cell(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    rows = rows.drop_duplicates("set_id")
    names = list(rows["set_id"])
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    blocks = None if rows["low"].iloc[0] == rows["high"].iloc[0] else rows["block"].to_numpy()
    links = search(sets, percent, blocks)
    return pd.DataFrame({"a": [names[i] for i, _ in links], "b": [names[j] for _, j in links]})


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, and the smallest doc_id reachable by links.

    A null text counts as empty; a document without words is alone, whatever
    others there are. Rows repeated under one id are members of their texts' groups. Only
    doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    described = stored(_described(docs, shingle_counts(docs, words), words, percent)
                       .withColumn("member", _member("set_id")), "shingles")
    sets = described.where("n_shingles > 0")
    cells = _cells(sets)
    first = sets.groupBy("set_id", "member").agg(F.min("doc_id").alias("of_id"))
    meetings = _meetings(docs, first.join(cells, "member").select("of_id", "set_id", "cells"), words)

    def search_cell(rows: pd.DataFrame) -> pd.DataFrame:
        return _search_cell(rows, percent)
    links = meetings.groupBy("cell", "low", "high").applyInPandas(search_cell, "a binary, b binary")
    roots = component_roots(links).select(F.col("node").alias("set_id"), "root")
    placed = described.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, whole rows as they came: the one with the smallest doc_id.

    Documents without an id come last; of rows repeated under one id the first stored one stays.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"),
                              F.struct(*docs.columns).alias("doc")), "documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row_id")
    groups = near_copy_groups(rows.select(place.alias("doc_id"), "doc.text"), words, percent)
    # Stored, so that Spark knows its size and sends it to the long rows if that is small.
    copies = stored(groups.where("doc_id != component_id").select("doc_id.row_id"), "copies")
    return rows.join(copies, "row_id", "left_anti").select("doc.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group under 90 per cent of shared three-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
