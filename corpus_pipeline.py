"""Prepares a text corpus for training: rejects, removes copies and test passages, encodes.

Each stage takes the documents its predecessor kept, stored as Parquet, and
returns whole rows; the last adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm import bpe_codec, decontamination, exact_dedup, near_duplicates, quality
from dockyard.llm.pretokens import tokenizer_path
from dockyard.llm.tables import read_table, stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    return near_duplicates.drop_near_copies(docs, words=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``token_ids``, and ``intact``: whether decoding gives the text back.

    Existing columns of these two names are replaced.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    encoded = bpe_codec.encode_documents(docs.select(rest.alias("doc"), "text"),
                                         tokenizer_path(bpe_codec.TOKENIZER))
    kept = [F.col("text" if c == "text" else f"doc.`{c}`") for c in docs.columns
            if c not in ("token_ids", "intact")]
    return encoded.select(*kept, "token_ids",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("intact"))


STAGES = [
    ("quality", accept_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what each keeps is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
