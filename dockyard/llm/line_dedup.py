"""Removal of passages of lines that stand anywhere earlier in the corpus.

A document is cut into chunks of 2 to 16 lines. A rolling hash over each line and the one
before it says where a chunk ends, so equal passages are cut alike whatever stands before
them. Chunks whose hash occurs once are done. The others are compared byte by byte, and of
equal chunks the first stays, so whatever is removed stood in full somewhere else before.
Lines at a passage's edges that share a chunk with other text stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import read_table

NO_ID = (1 << 63) - 1
MIN_LINES, MAX_LINES = 2, 16
#: One in so many lines may end a chunk.
MEAN_LINES = 2
#: Over one letter for each line, ``e`` where a chunk may end: a chunk. Only a document's last may be shorter.
CHUNK = rf"(.{{{MIN_LINES - 1},{MAX_LINES - 1}}}?)e|(.{{0,{MAX_LINES - 1}}})."


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where functions over arrays repeat it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _last_lines(lines: Column) -> Column:
    """A letter for each line, ``|`` for the last of a chunk; the hash of two lines allows an end after them."""
    may_end = _once(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: F.array_join(F.transform(
        hashes, lambda h, i: F.when(F.pmod(F.xxhash64(F.get(hashes, i - 1), h), F.lit(MEAN_LINES)) == 0, "e")
        .otherwise("-")), ""))
    return F.regexp_replace(may_end, CHUNK, "$1$2|")


def _chunks(text: Column) -> Column:
    """The chunks of a text. Each line has one more letter in front, which tells whether a chunk starts there."""
    def marked(lines: Column) -> Column:
        starts = F.split(F.concat(F.lit("|"), _last_lines(lines)), "")
        return F.array_join(F.zip_with(lines, F.slice(starts, 1, F.size(lines)), lambda line, start: F.concat(
            F.when(start == "|", "-").otherwise("+"), line)), "\n")
    return F.split(_once(F.split(text, "\n", -1), marked), "\n-", -1)


def _without(text: Column, gone: Column) -> Column:
    """The text without the chunks at the places ``gone``."""
    left = _once(_chunks(text), lambda chunks: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), gone), lambda i: F.concat(
            F.when(i > 0, "-").otherwise(""), F.get(chunks, i))), "\n"))
    return F.regexp_replace(left, "(^|\n)[+-]", "$1")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and the remaining ``text`` of each document.

    The first of equal chunks is the one in the document with the smallest id, and there
    the first by position. Rows equal in id and text count as one document: each keeps the
    chunk. Documents without an id come last. Null text stays null with no lines; empty text
    is one empty line.
    """
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("owner"),
                        F.xxhash64("text").alias("text_key"))
    chunks = keyed.select("owner", "text_key", F.posexplode(_chunks(F.col("text"))).alias("place", "chunk")).where(
        F.contains("chunk", F.lit("\n"))).withColumn("chunk", F.regexp_replace("chunk", "^-", "")).withColumn(
        "chunk_key", F.xxhash64("chunk"))
    repeated = chunks.groupBy("chunk_key").count().where("count > 1").select("chunk_key")
    suspects = chunks.join(repeated, "chunk_key")
    here = F.struct("owner", "text_key", "place")
    firsts = suspects.groupBy("chunk_key", "chunk").agg(F.min(here).alias("first"))
    again = suspects.join(firsts, ["chunk_key", "chunk"]).where(here != F.col("first"))
    n_lines = (F.regexp_count("chunk", F.lit("\n")) + 1).alias("n_lines")
    removed = again.groupBy("owner", "text_key").agg(F.collect_set(F.struct("place", n_lines)).alias("gone")).select(
        "owner", "text_key", F.col("gone.place").alias("gone"),
        F.aggregate("gone", F.lit(0), lambda n, c: n + c["n_lines"]).alias("n_removed"))
    return keyed.join(removed, ["owner", "text_key"], "left").select(
        "doc_id", F.coalesce(F.array_size(F.split("text", "\n", -1)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(_without(F.col("text"), F.col("gone"))).alias("text"))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the chunks of lines that stand elsewhere before it."""
    return drop_repeated_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))
