"""Idempotent file loads and atomically replaced tables."""

from __future__ import annotations

import os
import tempfile

from dockyard.plans import cleansing, maintenance
from dockyard.sources.sinks import TableStore, load_files


def test_load_files_once(spark):
    src = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "src")
    spark.range(100).repartition(4).write.parquet(src)
    assert load_files(spark, src, "loaded_once") == (100, 100)
    assert load_files(spark, src, "loaded_once") == (0, 100)
    spark.range(100, 130).coalesce(1).write.mode("append").parquet(src)
    assert load_files(spark, src, "loaded_once") == (30, 130)
    assert spark.newSession().table("loaded_once").select("id").distinct().count() == 130
    assert spark.table("loaded_once_files").agg({"rows": "sum"}).first()[0] == 130


def test_interrupted_load_is_repaired(spark):
    src = os.path.join(tempfile.mkdtemp(prefix="sinks-"), "src")
    spark.range(50).repartition(3).write.parquet(src)
    load_files(spark, src, "interrupted")
    # A stop after the rows were written but before their files were listed.
    spark.sql("DROP TABLE interrupted_files")
    assert load_files(spark, src, "interrupted") == (50, 50)
    spark.range(50, 60).write.mode("append").parquet(src)
    spark.sql("INSERT INTO interrupted PARTITION (load_no = 2) SELECT id FROM range(50, 55)")
    assert load_files(spark, src, "interrupted") == (10, 60)


def test_loads_report_the_named_table(spark, sf0001):
    silver = maintenance.load_silver_to_table(spark, sf0001).first()
    assert silver.table_name == "trusted_shipments"
    assert silver.rows_loaded == silver.rows_in_table == cleansing.silver_shipments(spark, sf0001).count()
    refused = maintenance.load_quarantine_to_table(spark, sf0001).first()
    assert refused.rows_in_table == cleansing.quarantine_shipments(spark, sf0001).count()


def test_table_store_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert not store.exists("t")
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5
    # Replacing a table from its own current content works, as the upsert does.
    current = store.read("t")
    store.replace("t", current.where("id < 2"))
    assert store.read("t").count() == 2


def test_replace_parts_drops_emptied_parts(spark):
    from pyspark.sql import functions as F
    store = TableStore(spark, tempfile.mkdtemp(prefix="parts-"))
    part = F.col("month")
    rows = spark.createDataFrame([("a", "01"), ("b", "02"), ("c", "02")], "id string, month string")
    store.replace_parts("t", rows, part, None)
    first = store.part_folders("t")
    assert sorted(first) == ["01", "02"]
    # "a" leaves month 01, its only row; month 02 is left untouched.
    moved = spark.createDataFrame([("a", "03")], "id string, month string")
    store.replace_parts("t", moved, part, ["01", "03"])
    after = store.part_folders("t")
    assert sorted(after) == ["02", "03"] and after["02"] == first["02"]
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", "03"), ("b", "02"), ("c", "02")]
