"""Token counts of documents, mostly without merging.

Many vocabulary strings, encoded alone, come out as exactly one token. Which
ones do is proved once, by encoding the vocabulary; a piece of text that equals
such a string then counts as one without any merge. Only the other pieces are
merged, and their counts are remembered for the rest of the task.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.pretokens import (WORDS_ONLY, Splitter, byte_letters, token_bytes,
                                    tokenizer_path)
from dockyard.llm.tables import read_table

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048
WORD_END = "</w>"
#: Merged pieces remembered by a task before it starts anew.
REMEMBERED = 300_000


def whole_tokens(splitter: Splitter) -> list[str]:
    """The vocabulary's word strings that encode alone as one token."""
    letters = byte_letters()
    words = set()
    for token in splitter.tokenizer.get_vocab(with_added_tokens=False):
        if token.endswith(WORD_END):
            word = token_bytes(token.removesuffix(WORD_END), letters).decode("utf-8", "ignore")
            if word and splitter.pieces(word) == [word]:
                words.add(word)
    ordered = sorted(words)
    return [w for w, ids in zip(ordered, splitter.merge(ordered)) if len(ids) == 1]


class TokenCounter:
    """Counts the tokens of texts for one tokenizer definition."""

    def __init__(self, definition: str):
        self.splitter = Splitter(definition, WORDS_ONLY, lower=True)
        self.whole = dict.fromkeys(whole_tokens(self.splitter), 1)
        self.counts = dict(self.whole)

    def count(self, text: str | None) -> int:
        """The number of tokens; 0 for a null or empty text."""
        total = 0
        for stretch, special in self.splitter.segments(text or ""):
            if special is not None:
                total += 1
                continue
            pieces = self.splitter.pieces(stretch)
            if unknown := list(set(pieces).difference(self.counts)):
                if len(self.counts) > len(self.whole) + REMEMBERED:
                    self.counts = dict(self.whole)
                    unknown = list(set(pieces).difference(self.counts))
                self.counts.update(zip(unknown, map(len, self.splitter.merge(unknown))))
            total += sum(map(self.counts.__getitem__, pieces))
        return total


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of a text column under the tokenizer file at ``path``."""
    definition = Path(path).read_text(encoding="utf-8")

    def count(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(definition).count).astype("int64")
    return F.pandas_udf(count, "long")(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it is longer than the context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_path(TOKENIZER)))
    return counted.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
