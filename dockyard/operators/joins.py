"""Lookup joins from the shipment fact to the place dimension.

No join is forced to broadcast: Spark does so when the dimension's size in bytes
allows, and otherwise shuffles and splits hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def location_spellings(dim_location: DataFrame) -> DataFrame:
    """Each place-dimension row under the spellings a shipment may use for it.

    A place matches a row when it equals ``city || ', ' || country`` or the bare
    city. Exploding each row into its distinct spellings turns that OR
    condition into an equi-join, one match per dimension row as before.
    """
    spellings = F.array_distinct(F.array(
        F.concat(F.col("city"), F.lit(", "), F.col("country")), F.col("city")))
    return dim_location.select(
        F.col("location_key"), F.explode(spellings).alias("_spelling")
    ).where(F.col("_spelling").isNotNull())


def lookup_location(df: DataFrame, spellings: DataFrame, col: str, key: str) -> DataFrame:
    """Left join adding ``key`` from every place row matching ``df[col]``; may fan out."""
    side = spellings.select(F.col("_spelling").alias("_loc_" + col), F.col("location_key").alias(key))
    return df.join(side, F.col(col) == F.col("_loc_" + col), "left").drop("_loc_" + col)
