"""Connected components of long chains, hot nodes and odd links."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockyard.operators import components


def roots(links) -> dict:
    return dict(map(tuple, components.component_roots(links).collect()))


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, once = [], components._to_smallest
    monkeypatch.setattr(components, "_to_smallest", lambda links: (rounds.append(1), once(links))[1])
    chain = spark.range(2000).select((F.col("id") * 7919 % 2003).alias("a"), ((F.col("id") + 1) * 7919 % 2003).alias("b"))
    assert roots(chain) == {i * 7919 % 2003: 0 for i in range(1, 2001)}
    assert len(rounds) / 2 < 20


def test_hot_node_and_odd_links(spark):
    hot = spark.range(1, 20_000).select(F.lit(20_001).cast("long").alias("a"), F.col("id").alias("b"))
    odd = spark.createDataFrame([(30_001, 30_000), (30_001, 30_000), (40_000, 40_000), (None, 5), (50_000, None)], "a long, b long")
    assert roots(hot.unionByName(odd)) == {**{i: 1 for i in range(2, 20_000)}, 20_001: 1, 30_001: 30_000}
    assert roots(odd.limit(0)) == {}
