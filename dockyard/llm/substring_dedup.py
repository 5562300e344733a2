"""Passages of many words that occur more than once in the corpus, and their removal.

Every window of ``WINDOW`` consecutive words is judged. Equal windows must meet,
yet comparing all windows, or every document with every other's index, would
grow beyond any cluster. So each window is named by an *anchor*, the run of
``ANCHOR`` words in it with the smallest hash: equal windows have equal anchors.

1. Anchors are counted. A window whose anchor occurs once can't be repeated,
   which settles most of the corpus with eight bytes for about fifteen words.
2. A repeated anchor's windows meet at the smallest document that holds it.
   Neighbouring windows that meet at one place travel as one stretch of text,
   and equal stretches are sent once with their number.
3. Places are gathered in shards. A shard builds a compressed FM-index over its
   stretches and searches their windows backwards in it, word for word, so the
   answer is exact.
4. Words inside repeated windows are removed from their documents.

Where more text meets than a shard should hold, as around a very common passage,
the windows are dealt out by their own hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.exact_dedup import hashed
from dockyard.llm.fm_index import FMIndex
from dockyard.llm.tables import most_frequent, read_table, stored

WINDOW = 35
ANCHOR = 8
#: Words that a shard's index should hold.
SHARD_WORDS = 2_000_000
#: Longest sequence of words that an index can search at once.
DEPTH = 64
#: How many of the most common repeated anchors are sent to all tasks.
COMMON_ANCHORS = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, unchanged; none for a null text."""
    return (text or "").encode().split()


def stretches(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of windows with one anchor begins, and the anchor's hash.

    Both are empty for fewer words than a window has.
    """
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - ANCHOR + 1, np.uint64)
    for i in range(ANCHOR):
        runs = (runs ^ hashes[i:i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    views = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    places = np.arange(len(views)) + views.argmin(axis=1)
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    return starts, runs[places[starts]].view(np.int64)


def _described(docs: DataFrame) -> DataFrame:
    """Per document: its key, number of words, digest of its words, anchors."""
    def describe(texts: pd.Series) -> pd.DataFrame:
        # One text at a time: a batch holds thousands.
        split = (words_of(t) for t in texts)
        return pd.DataFrame(
            [(len(w), hashlib.sha256(b" ".join(w)).hexdigest(), stretches(w)[1]) for w in split],
            columns=["n_words", "words_sha256", "anchors"])
    described = F.pandas_udf(describe, "n_words long, words_sha256 string, anchors array<long>")
    return docs.select(_key(), _member(), described("text").alias("d")).select("key", "member", "d.*")


def _key() -> Column:
    """Rows with one id and one text are alike in all they can be asked here."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _member() -> Column:
    """A short name of a document, to find its anchors by. A shared one only adds candidates."""
    return F.xxhash64("doc_id", "text").alias("member")


def _with_repeated_anchors(docs: DataFrame, described: DataFrame) -> DataFrame:
    """(key, text, anchors, places) of the documents that hold anchors occurring more than once."""
    anchors = described.select("member", F.explode("anchors").alias("anchor"))
    repeated = stored(anchors.groupBy("anchor").agg(F.min("member").alias("place"), F.count("*").alias("n"))
                      .where("n > 1"), "repeated-anchors")
    # The holders of a very common anchor must not meet in one task, so all tasks get its row.
    common = F.broadcast(most_frequent(repeated, COMMON_ANCHORS).drop("n"))
    rest = anchors.join(common, "anchor", "left_anti").join(repeated.drop("n"), "anchor")
    held = (anchors.join(common, "anchor").unionByName(rest).groupBy("member")
            .agg(F.sort_array(F.collect_set(F.struct("anchor", "place"))).alias("held"))
            .select("member", "held.anchor", "held.place"))
    return (docs.select(_key(), _member(), "text").join(held, "member")
            .select("key", "text", F.col("anchor").alias("anchors"), F.col("place").alias("places")))


def _stretches(texts: DataFrame) -> DataFrame:
    """(key, place, start, words): text to meet at each place, words joined by spaces."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, held, places in batch.itertuples(index=False):
                words = words_of(text)
                starts, anchors = stretches(words)
                at = np.minimum(np.searchsorted(held, anchors), len(held) - 1)
                repeated, place = held[at] == anchors, places[at]
                new = np.concatenate(([True], (place[1:] != place[:-1]) | (repeated[1:] != repeated[:-1])))
                starts, place, repeated = starts[new], place[new], repeated[new]
                ends = np.append(starts[1:], len(words) - WINDOW + 1) + WINDOW - 1
                for i in np.flatnonzero(repeated):
                    rows.append((key, place[i], starts[i], b" ".join(words[starts[i]:ends[i]]).decode()))
                if len(rows) > 10_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)
    names = ["key", "place", "start", "words"]
    return texts.mapInPandas(
        cut, "key struct<doc_id:long,text_hash:long>, place long, start int, words string")


def _spread(found: DataFrame) -> DataFrame:
    """The stretches, with those of overfull places cut into windows that meet by their hash."""
    split = F.split("words", " ")
    # One row of 16 bytes at most for each SHARD_WORDS words of the corpus.
    # Stored, so that Spark knows its size and sends it to the stretches if that is small.
    heavy = stored(found.select("place", hashed(F.col("words")).alias("id"), F.size(split).alias("n")).distinct()
                   .groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") > SHARD_WORDS)
                   .select("place", F.lit(True).alias("heavy")), "overfull-places")
    windows = F.transform(F.sequence(F.lit(0), F.size(split) - WINDOW), lambda i: F.struct(
        (F.col("start") + i).alias("start"),
        F.array_join(F.slice(split, i + 1, WINDOW), " ").alias("words")))
    pieces = F.when(F.col("heavy"), windows).otherwise(F.array(F.struct("start", "words")))
    return (found.join(heavy, "place", "left")
            .select("key", "place", "heavy", F.explode(pieces).alias("s"))
            .select("key", "s.start", "s.words",
                    F.when(F.col("heavy"), F.xxhash64("s.words")).otherwise(F.col("place")).alias("place")))


def repeated_windows(stretch_words: list[str], counts: np.ndarray) -> list[np.ndarray]:
    """For each different stretch, which of its windows occur elsewhere.

    A stretch that itself occurs more than once has only repeated windows; the
    windows of the others are searched in the index of all.
    """
    split = [s.split(" ") for s in stretch_words]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    symbols: dict[str, int] = {}
    text = np.fromiter((symbols.setdefault(w, len(symbols) + 1) for s in split for w in (*s, "")),
                       np.int64, int(sizes.sum()) + len(split))
    begins = np.cumsum(sizes + 1) - sizes - 1
    n_windows, single = sizes - WINDOW + 1, counts == 1
    found = np.zeros(len(text), bool)
    if single.any():
        found = FMIndex(text, DEPTH).repeated_windows(text, begins[single], n_windows[single], WINDOW)
    return [np.flatnonzero(found[b:b + n]) if alone else np.arange(n)
            for b, n, alone in zip(begins, n_windows, single)]


def _search(pieces: DataFrame) -> DataFrame:
    """(id, windows): places of the repeated windows in each different stretch."""
    total = pieces.select(F.sum(F.size(F.split("words", " ")))).first()[0] or 0
    shard = F.pmod("place", F.lit(2 * total // SHARD_WORDS + 1))
    different = pieces.groupBy("place", "words").count().withColumn("shard", shard)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        windows = repeated_windows(list(rows["words"]), rows["count"].to_numpy())
        out = pd.DataFrame({"words": rows["words"].to_numpy(), "windows": windows})
        return out[[len(w) > 0 for w in windows]]
    found = different.groupBy("shard").applyInPandas(search, "words string, windows array<int>")
    return found.select(hashed(F.col("words")).alias("id"), "windows")


def _without(text: str | None, starts: np.ndarray) -> tuple[int, str]:
    """The number of words inside the windows, and the others joined by spaces."""
    words = words_of(text)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.asarray(starts) + WINDOW, -1)
    gone = np.cumsum(steps)[:-1] > 0
    return int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()


def changed_documents(docs: DataFrame, described: DataFrame) -> DataFrame:
    """(key, n_removed, kept) of each document that holds repeated windows."""
    texts = stored(_with_repeated_anchors(docs, described), "anchored")
    pieces = _spread(stored(_stretches(texts), "stretches"))
    placed = (pieces.select("key", "start", hashed(F.col("words")).alias("id")).join(_search(pieces), "id")
              .select("key", F.transform("windows", lambda w: w + F.col("start")).alias("starts"))
              .groupBy("key").agg(F.flatten(F.collect_set("starts")).alias("starts")))

    @F.pandas_udf("n_removed long, kept string")
    def without(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, s) for t, s in zip(texts, starts)],
                            columns=["n_removed", "kept"])
    return (texts.select("key", "text").join(placed, "key")
            .select("key", without("text", "starts").alias("w")).select("key", "w.*"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated windows, a digest of the others.

    A null or empty text has no words. Repeated rows count as documents of
    their own, so their long texts are removed from each.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    described = stored(_described(docs), "anchors")
    changed = changed_documents(docs, described).select(
        F.col("key").alias("of"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")).distinct()
    return described.join(changed, F.col("key") == F.col("of"), "left").select(
        "key.doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"))
