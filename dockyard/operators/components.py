"""Connected components of a graph given as a table of links.

Alternates two steps until the links form stars. In the first, every node tells
its larger neighbours of the smallest node it knows; in the second, it tells its
smaller ones. The number of rounds grows with the logarithm of the longest
chain, not with its length. A node's minimum is an aggregation combined before
the shuffle, so a node with very many links is never gathered in one task. Each
round's links are stored in the shared folder, so a lost executor repeats none
of the earlier rounds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.session import fresh_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, other, least): each link with the smallest of the node and its neighbours."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node that isn't itself the smallest node of its component.

    ``links`` has two columns, the ends of each link, of one orderable type.
    Links of a node to itself, repeated links and links with a null end change
    nothing; an empty table gives an empty result.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "components")
    a, b = links.columns
    current = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    before, rounds = None, 0
    while True:
        path = os.path.join(folder, str(rounds))
        current.write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before or not state[0]:
            return current.withColumnRenamed("other", "root")
        before, rounds = state, rounds + 1
        both = current.unionByName(current.select(F.col("other").alias("node"),
                                                  F.col("node").alias("other")))
        large = (_to_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _to_smallest(large)
        current = (small.select(F.explode(F.array("node", "other")).alias("node"),
                                F.col("least").alias("other"))
                   .where("node != other").distinct())
