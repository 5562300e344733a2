"""Misspelt places: pairs of spellings a few edits apart, found by a join.

Two texts at most two edits apart are equal after at most two characters are taken from
each. So each place is looked up by what is left of it without up to two characters, and only
places that share such a remainder are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _without_one(texts: Column) -> Column:
    """All texts that come from ``texts`` by taking one character out."""
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.when(t != "", F.transform(
        F.sequence(F.lit(1), F.char_length(t)), lambda i: F.concat(F.substring(t, 1, i - 1), F.substr(t, i + 1))))
        .otherwise(F.array().cast("array<string>")))))


def remainders(text: Column, edits: int = MAX_EDITS) -> Column:
    """The text without up to ``edits`` characters, in all ways."""
    found, last = F.array(text), F.array(text)
    for _ in range(edits):
        last = _without_one(last)
        found = F.array_union(found, last)
    return found


def place_counts(bronze: DataFrame) -> DataFrame:
    """How many records name each place, once for each role."""
    named = bronze.select(F.explode(F.array(F.trim("origin"), F.trim("destination"))).alias("place"))
    return named.where("place is not null").groupBy("place").agg(F.count("*").alias("records"))


def misspelt_places(places: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Places with a more frequent one at most ``edits`` edits away, and the likeliest such place.

    An edit inserts, deletes or replaces a character. The nearest place is the likeliest, then
    the one with most records, then the first in binary order.
    """
    keyed = places.select("place", "records", F.explode(remainders(F.col("place"), edits)).alias("rest"))
    meant = keyed.select(F.col("place").alias("suggestion"), F.col("records").alias("suggestion_records"), "rest")
    near = (keyed.join(meant, "rest").where("suggestion_records > records").drop("rest").distinct()
            .withColumn("edits", F.levenshtein("place", "suggestion")).where(F.col("edits") <= edits))
    best = F.min(F.struct("edits", -F.col("suggestion_records"), "suggestion", "suggestion_records"))
    return near.groupBy("place", "records").agg(best.alias("best")).select(
        "place", "records", "best.suggestion", "best.suggestion_records", "best.edits")
