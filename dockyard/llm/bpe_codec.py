"""Byte-pair encoding and decoding of whole documents with a lexicon of frequent words.

The corpus's most frequent words are encoded once and compiled into a
transducer (see ``lexicon``), which every task maps into memory. Documents are
split into pieces; pieces in the lexicon take its ids, all others are merged by
the vocabulary's rules, so the ids are those of the tokenizer whatever the
lexicon holds. Its size changes only the speed.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.lexicon import Lexicon, compile_lexicon, ranges
from dockyard.llm.pretokens import (WITH_SPACES, Splitter, byte_letters, token_bytes,
                                    tokenizer_path)
from dockyard.llm.tables import most_frequent, read_table, shipped_file, stored

TOKENIZER = "byte_bpe_50k.json"
LEXICON_WORDS = 100_000
#: Characters of text encoded together, and merged pieces or counted words held at once.
BLOCK_CHARS = 1_000_000
REMEMBERED = 300_000


@lru_cache(maxsize=1)
def _splitter(definition: str) -> Splitter:
    return Splitter(definition, WITH_SPACES, lower=False)


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in blocks of about BLOCK_CHARS characters; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


class Encoder:
    """Encodes blocks of texts for one tokenizer definition and lexicon."""

    def __init__(self, definition: str, lexicon: Lexicon):
        self.splitter, self.lexicon = _splitter(definition), lexicon
        self.merged: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        pieces, ends, special = [], [], {}
        for text in texts:
            for stretch, special_id in self.splitter.segments(text):
                if special_id is None:
                    pieces += self.splitter.pieces(stretch)
                else:
                    pieces.append(stretch)
                    special[stretch] = [special_id]
            ends.append(len(pieces))
        words = dict(zip(dict.fromkeys(pieces), itertools.count()))
        ids, starts, lengths = self._ids_of(list(words), special)
        places = np.fromiter(map(words.__getitem__, pieces), np.int64, len(pieces))
        counts = lengths[places]
        before = np.concatenate(([0], np.cumsum(counts)))
        return ids[ranges(starts[places], counts)], np.diff(before[[0, *ends]])

    def _ids_of(self, words: list[str], special: dict[str, list[int]]
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words in one array, and each word's start and length in it."""
        ranks = self.lexicon.find(words)
        known, unseen = np.flatnonzero(ranks >= 0), np.flatnonzero(ranks < 0)
        if len(self.merged) > REMEMBERED:
            self.merged = {}
        self.merged.update(special)
        new = [words[i] for i in unseen if words[i] not in self.merged]
        self.merged.update(zip(new, self.splitter.merge(new)))
        merged = [self.merged[words[i]] for i in unseen]
        ids, lengths = self.lexicon.ids_of(ranks[known])
        counts = np.zeros(len(words), np.int64)
        counts[known], counts[unseen] = lengths, [*map(len, merged)]
        order = np.concatenate((known, unseen))
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        rest = np.fromiter(itertools.chain.from_iterable(merged), np.int64)
        return np.concatenate((ids, rest)), starts, counts


def word_counts(docs: DataFrame, definition: str) -> DataFrame:
    """How often each piece occurs in all texts: (word, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.string()),
                                    pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                for stretch, special in _splitter(definition).segments(text.as_py() or ""):
                    if special is None:
                        seen.update(_splitter(definition).pieces(stretch))
                if len(seen) > REMEMBERED:
                    yield rows()
                    seen.clear()
        yield rows()
    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, definition: str, size: int = LEXICON_WORDS) -> bytes:
    """The compiled transducer of the most frequent words, at most ``size``, that occur more than once."""
    repeated = stored(word_counts(docs, definition).where("n > 1"), "word-counts")
    words = [row.word for row in most_frequent(repeated, size).collect()]
    return compile_lexicon(dict(zip(words, _splitter(definition).merge(words)))).tobytes()


def encode_documents(docs: DataFrame, path: str, lexicon_size: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with the columns ``token_ids``, the ids of each whole text, and ``decoded``, their text.

    A null or empty text has no ids and decodes to empty text. Existing columns of these names are
    replaced. Both come from one pass, as a second one would need as many Python workers again.
    """
    definition = Path(path).read_text(encoding="utf-8")
    # Bounded by lexicon_size words of at most 64 bytes each.
    lexicon = shipped_file(docs.sparkSession, build_lexicon(docs, definition, lexicon_size), "lexicon")
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias("token_ids"),
                         F.lit(None).cast("string").alias("decoded")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition, Lexicon.mapped(SparkFiles.get(lexicon)))
        table = decoding_table(definition)
        for batch in batches:
            done = 0
            for texts in _blocks(batch.column("text").to_pylist()):
                part = batch.slice(done, len(texts))
                done += len(texts)
                ids, counts = encoder.encode(texts)
                ends = np.cumsum([0, *counts]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
                decoded = pa.array([decode(ids[a:b].tolist(), table) for a, b in zip(ends, ends[1:])], pa.string())
                yield pa.record_batch([*part.columns, lists, decoded], [*kept, "token_ids", "decoded"])
    return docs.select(*kept).mapInArrow(encode, schema)


def decode(ids: list[int], table: dict[int, bytes]) -> str:
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def decoding_table(definition: str) -> dict[int, bytes]:
    """The bytes of every id; special strings stand for themselves."""
    content, letters = json.loads(definition), byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return ({i: token_bytes(t, letters) for t, i in content["model"]["vocab"].items() if t not in special}
            | {i: t.encode() for t, i in special.items()})


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of each row's ``token_ids``, null for null."""
    definition = Path(path).read_text(encoding="utf-8")

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        table = decoding_table(definition)
        return ids.map(lambda each: None if each is None else decode(each.tolist(), table))
    return encoded.withColumn("decoded", decoded("token_ids"))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_path(TOKENIZER)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
