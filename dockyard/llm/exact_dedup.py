"""Exact copies among documents, found by comparing recipes of content-defined chunks.

Two texts count as equal when they are identical without their white space. A
text is cut where its own characters say so, never at fixed offsets, and each
chunk gets an identifier. Chunks are deduplicated once across the corpus, which
verifies that no two different chunks share an identifier. From then on a
document is only its recipe, the ordered list of identifiers: equal recipes are
equal texts, and the long texts themselves don't move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_CHUNK, MAX_CHUNK = 256, 4096


def _codes(remainder: int) -> str:
    """The visible Latin-1 characters whose code leaves this remainder modulo 8."""
    return "".join(rf"\x{{{c:x}}}" for c in range(33, 256) if c % 8 == remainder)


#: A chunk ends after a character of remainder 0 and one of remainder 4, and at
#: MAX_CHUNK characters where no such pair comes.
CHUNK = (rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[{_codes(0)}][{_codes(4)}])"
         rf"|.{{1,{MAX_CHUNK}}}")


def hashed(chunk: Column) -> Column:
    """128 bits that identify a chunk."""
    return F.struct(F.xxhash64(chunk).alias("a"), F.xxhash64(F.lit(1), chunk).alias("b"))


def _recipes(docs: DataFrame, row_id: Column, identify) -> DataFrame:
    """One short row per document: digest, length and the identifiers of its chunks."""
    return stored(docs.select(
        row_id.alias("row_id"), "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), _bare().alias("bare"))
        .select("row_id", "doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
                F.transform(_chunks(F.col("bare")), identify).alias("recipe")), "recipes")


def _bare() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, "")


def _chunks(bare: Column) -> Column:
    return F.regexp_extract_all(bare, F.lit(CHUNK), F.lit(0))


def _clashes(docs: DataFrame, identify) -> bool:
    """Whether two different chunks of the corpus share an identifier."""
    chunks = docs.select(F.explode(_chunks(_bare())).alias("chunk"))
    distinct = chunks.select(identify(F.col("chunk")).alias("id"), "chunk").distinct()
    return not distinct.groupBy("id").count().where("count > 1").isEmpty()


def copy_groups(docs: DataFrame, row_id: Column | None = None) -> DataFrame:
    """Per document: row_id, doc_id, the copy that stays, group size, digest.

    Of equal texts the one with the most characters stays, then the smallest
    doc_id (null last), then the first stored row, so that of rows repeated
    under one id just one stays. Null counts as empty text, and all texts
    without visible characters are equal. ``row_id`` must be unique; by default
    rows are numbered.
    """
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    # Should hashes ever clash, the chunks themselves are the identifiers.
    identify = (lambda chunk: chunk) if _clashes(docs, hashed) else hashed
    recipes = _recipes(docs, row_id, identify)
    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                           "doc_id", "row_id"))
    groups = recipes.groupBy("recipe").agg(first.alias("stays"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "row_id", "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("stays.row_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, whole rows as they came."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"),
                              F.struct(*docs.columns).alias("doc")), "documents")
    groups = copy_groups(rows.select("row_id", "doc.doc_id", "doc.text"), F.col("row_id"))
    # Stored, so that Spark knows its size and sends it to the long rows if that is small.
    copies = stored(groups.where("not kept").select("row_id"), "copies")
    return rows.join(copies, "row_id", "left_anti").select("doc.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays, and its group's size."""
    return copy_groups(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("row_id")
