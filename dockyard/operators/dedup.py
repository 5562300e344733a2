"""First row per key, duplicate flags and exact ranks, all safe under key skew.

A window partitioned by key sends every row of a key to one task, so one hot
key (a junk id shared by a third of the rows, say) would stall a job. These
operators use aggregations instead, which combine map-side before the shuffle,
and joins on the unique row key, which cannot skew. Only ``rank_within_key``
needs a per-key order; it ranks ordinary keys with a window and splits hot
keys across tasks by a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def first_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The earliest row of each key by ``order`` (ascending, NULLs first within a field).

    ``order`` must end in columns that make it total so the choice is
    deterministic. One aggregation: partial minimums per map task, so a hot key
    costs one row per task in the shuffle.
    """
    fields = list(dict.fromkeys(order + [c for c in payload if c not in order]))
    firsts = df.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_first"))
    return firsts.select(key, *[F.col(f"_first.{c}").alias(c) for c in fields if c != key])


def flag_first(df: DataFrame, key: str, order: list[str], row_key: list[str],
               flag: str = "is_first") -> DataFrame:
    """Adds a definite boolean ``flag``: the row is the earliest of its key.

    The earliest row keys come from an aggregation and are joined back on the
    unique row key, so neither step skews.
    """
    firsts = first_per_key(df, key, order, row_key).select(*row_key).withColumn(flag, F.lit(True))
    return df.join(firsts, row_key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def key_counts(df: DataFrame, key: str, name: str = "key_rows") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def flag_repeated_keys(df: DataFrame, key: str, flag: str = "is_duplicate") -> DataFrame:
    """Adds ``flag``: at least two rows share the key (NULL keys count as one key)."""
    counts = key_counts(df, key, "_n").withColumnRenamed(key, "_k")
    joined = df.join(counts, F.col(key).eqNullSafe(F.col("_k")), "left")
    return joined.withColumn(flag, F.col("_n") > 1).drop("_k", "_n")


def rank_within_key(df: DataFrame, key: str, order: list[str], rank_col: str = "rank",
                    hot_threshold: int = 1_000_000, split_partitions: int | None = None) -> DataFrame:
    """Exact 1-based row number of each row within its key, by ``order`` (total).

    Keys with at most ``hot_threshold`` rows are ranked by a window. Rows of
    hotter keys are sorted by (key, order) with a range-partitioned sort that
    spreads one key over many tasks; each task numbers its rows and adds the
    count of the key's rows in earlier tasks. The hot-key list is bounded by
    rows / ``hot_threshold``, so it is broadcast safely.
    """
    counts = key_counts(df, key, "_n").where(F.col("_n") > hot_threshold).select(
        F.col(key).alias("_hot_key"))
    window = Window.partitionBy(key).orderBy(*order_columns(order))
    # One aggregation job decides; without a hot key every key is ranked by the window alone.
    if counts.limit(1).count() == 0:
        return df.withColumn(rank_col, F.row_number().over(window))
    marked = df.join(F.broadcast(counts), F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    cold = marked.where(F.col("_hot_key").isNull()).drop("_hot_key")
    cold_ranked = cold.withColumn(rank_col, F.row_number().over(window))
    hot = marked.where(F.col("_hot_key").isNotNull()).drop("_hot_key")
    parts = split_partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_hot = hot.repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
    # Positions depend on the range bounds, so they are computed once and kept.
    with_pos = sorted_hot.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.spark_partition_id()).checkpoint(eager=True)
    per_part = with_pos.groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_base"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(
            Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)),
    ).select(F.col(key).alias("_k"), "_part", "_offset", "_base")
    hot_ranked = with_pos.join(
        offsets,
        F.col(key).eqNullSafe(F.col("_k")) & (with_pos["_part"] == offsets["_part"]),
    ).select(
        *[with_pos[c] for c in df.columns],
        (F.col("_offset") + (with_pos["_mid"] - F.col("_base")) + 1).cast("int").alias(rank_col),
    )
    return cold_ranked.unionByName(hot_ranked)
