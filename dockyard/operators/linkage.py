"""Record linkage: connected components of records describing one shipment.

Two records are linked when their normalised ids are equal (not NULL) or when
their shipment details (date, cost, trimmed carrier, origin and destination,
all present) are equal. The graph's nodes are ids, not records: a junk id shared by
very many records is one node. A record without an id is found by its details, or by
itself. Only details that occur under several nodes link any, so the graph has just these
nodes and the many shipments that were sent under one id stay out of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions.ids import normalize_id
from dockyard.operators.components import component_roots
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.session import fresh_dir
from dockyard.sources.sinks import write_parquet


def _link_keys(bronze: DataFrame, rules: Rules) -> DataFrame:
    """Each record with its id, its details as text (null if incomplete), and the node it is found by."""
    details = F.struct("shipment_date", "shipping_cost", *[F.trim(c).alias(c) for c in ("carrier", "origin", "destination")])
    keyed = bronze.select("source_file", "line_no", normalize_id(F.col("shipment_id"), rules).alias("id"),
                          details.alias("details"))
    complete = F.lit(True)
    for c in ("shipment_date", "shipping_cost", "carrier", "origin", "destination"):
        complete = complete & F.col(f"details.{c}").isNotNull()
    texts = keyed.withColumn("details", F.when(complete, F.to_json("details")))
    return texts.withColumn("node", F.coalesce(
        F.when(F.col("id").isNotNull(), F.to_json(F.struct("id"))), "details",
        F.to_json(F.struct("source_file", "line_no"))))


def _links(records: DataFrame) -> DataFrame:
    """Each node found under details that other nodes have too, with the smallest of these nodes."""
    shared = records.where(F.col("details").isNotNull()).groupBy("details").agg(
        F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    return records.join(shared, "details").select("node", "least")


def record_linkage_components(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per record: the first record of its component, the component's size and distinct ids.

    The keys are stored first, so the records behind ``bronze`` are parsed once.
    """
    spark, keys = bronze.sparkSession, _link_keys(bronze, rules)
    records = spark.read.schema(keys.schema).parquet(write_parquet(keys, fresh_dir(spark, "linkage")))
    roots = component_roots(_links(records))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    found = records.groupBy("node").agg(
        F.min(F.struct("source_file", "line_no")).alias("first"), F.count("*").alias("group_size"),
        F.when(F.count("id") > 0, 1).otherwise(0).cast("long").alias("group_ids"))
    figures = ["first", "group_size", "group_ids"]
    groups = found.join(members, "node").groupBy("root").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size"), F.sum("group_ids").alias("group_ids"))
    linked = members.join(groups, "root").select("node", *[F.col(c).alias(f"linked_{c}") for c in figures])
    by_node = found.join(linked, "node", "left").select(
        "node", *[F.coalesce(f"linked_{c}", c).alias(c) for c in figures])
    return records.join(by_node, "node").select(
        "source_file", "line_no", F.col("first.source_file").alias("root_file"),
        F.col("first.line_no").alias("root_line"), "group_size", "group_ids")
