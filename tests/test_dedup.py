"""Skew-safe first-row, flag and rank operators against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockyard.operators import dedup


def sample(spark):
    # Key "hot" holds most rows, as a junk id shared by many records would.
    rows = [("hot", i % 7, f"f{i % 3}", i) for i in range(300)]
    rows += [("a", 2, "f1", 1001), ("a", 1, "f2", 1002), ("b", 5, "f0", 1003), (None, 1, "f0", 1004),
             (None, 0, "f9", 1005)]
    return spark.createDataFrame(rows, "k string, d int, f string, n int")


def test_rank_hot_path_matches_window(spark):
    df = sample(spark)
    order = ["d", "f", "n"]
    expected = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("k").orderBy(*order)))
    got = dedup.rank_within_key(df, "k", order, "rank", hot_threshold=10, split_partitions=5)
    assert got.count() == df.count()
    assert expected.exceptAll(got.select(*expected.columns)).count() == 0


def test_first_per_key_and_flags(spark):
    df = sample(spark)
    firsts = {r["k"]: (r["d"], r["f"], r["n"]) for r in
              dedup.first_per_key(df, "k", ["d", "f", "n"], ["n"]).collect()}
    assert firsts["a"] == (1, "f2", 1002) and firsts[None] == (0, "f9", 1005) and firsts["hot"][0] == 0
    flagged = dedup.flag_first(df, "k", ["d", "f", "n"], ["n"], "first")
    assert flagged.where("first").count() == 4
    repeated = {r["k"]: r["is_duplicate"] for r in dedup.flag_repeated_keys(df, "k").collect()}
    assert repeated["a"] and repeated[None] and not repeated["b"]
