"""Gold tables and marts under names, and the catalog of their columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockyard.operators.catalog import describe_tables
from dockyard.plans import gold
from dockyard.plans.publishing import publish_gold
from dockyard.sources import tables


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_objects_are_read_by_name_from_another_session(spark, sf0001):
    trusted = tables.trusted(spark, sf0001)
    rows = {r.object_name: (r.schema_name, r.object_type, r.rows) for r in publish_gold(spark, trusted, " gold_layer ").collect()}
    other = spark.newSession()
    assert len(rows) == 8 and {r[0] for r in rows.values()} == {"gold_layer"}
    for mart in ("carrier_failure_summary", "shipment_performance"):
        found = other.sql(f"SELECT * FROM gold_layer.{mart}")
        assert rows[mart] == ("gold_layer", "view", found.count())
        assert same(spark.table(f"gold_layer.{mart}"), getattr(gold, mart)(spark, sf0001))
    assert other.table("gold_layer.fact_shipments").count() == rows["fact_shipments"][2]
    again = publish_gold(spark, trusted.where("carrier = 'Kestrel Parcel'"), "gold_layer")
    assert {r.object_name: r.rows for r in again.collect()}["carrier_failure_summary"] == 1
    assert {r.object_name: r.rows for r in publish_gold(spark, trusted, "gold_layer").collect()} == {
        name: n for name, (_, _, n) in rows.items()}


def test_catalog_counts_every_column(spark, sf0001):
    trusted = tables.trusted(spark, sf0001)
    odd = spark.createDataFrame([("NULL", 1.5), ("", None), (None, 1.5), ("null", None)], "`a.b` string, n double")
    rows = {(r.table_name, r.column_name): r for r in describe_tables(
        {"trusted": trusted, "odd": odd, "empty": odd.limit(0)}).collect()}
    for i, (name, kind) in enumerate(trusted.dtypes, 1):
        counted = trusted.agg(F.count("*"), F.count_if(F.col(name).isNull()), F.count_distinct(name)).first()
        assert tuple(rows["trusted", name])[2:] == (i, kind, *counted)
    assert tuple(rows["odd", "a.b"])[2:] == (1, "string", 4, 1, 3) and tuple(rows["odd", "n"])[4:] == (4, 2, 1)
    assert tuple(rows["empty", "n"])[4:] == (0, 0, 0)
