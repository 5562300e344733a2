"""One scheduled run, from the landed feed to published marts and a quality report.

Steps, in order: cleanse the feed (bronze, silver and quarantine written
once), replace the silver and quarantine tables with them, stamp the
manifest for the files now loaded, merge the run into the trusted table
(atomic replace), rebuild the gold tables from it, evaluate every declared
rule, and publish the marts only when no error rule fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.plans.cleansing import run_cleansing
from dockyard.plans.gold import build_gold_tables, register_mart_views
from dockyard.plans.maintenance import TRUSTED, resume_pending_loads, upsert_trusted
from dockyard.plans.quality import is_publishable, run_quality_report
from dockyard.session import fresh_dir
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore


def run_pipeline(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Run every step into ``run_dir``; one row per produced table with its row count."""
    paths = run_cleansing(spark, tables.table_path(data_dir, tables.FEED), f"{run_dir}/silver",
                          f"{run_dir}/quarantine", bronze_path=f"{run_dir}/bronze")
    warehouse = TableStore(spark, f"{run_dir}/warehouse")
    # Cleansing covers the whole feed, so its result replaces the earlier one.
    for layer in ("silver", "quarantine"):
        warehouse.replace(f"{layer}_shipments", spark.read.parquet(paths[layer]))
    warehouse.ensure(TRUSTED, tables.table_path(data_dir, tables.TRUSTED))
    warehouse.ensure("landed_files", tables.table_path(data_dir, tables.MANIFEST))
    feed = tables.feed(spark, data_dir)
    resume_pending_loads(spark, warehouse, feed, f"{run_dir}/tables/bronze_by_file")

    bronze = spark.read.parquet(paths["bronze"])
    merged = upsert_trusted(warehouse, bronze)
    gold = build_gold_tables(warehouse, merged)
    register_mart_views(warehouse)

    checked = {TRUSTED: merged, **gold}
    report = run_quality_report(spark, tables.check_rules(spark, data_dir), checked,
                                f"{run_dir}/quality_reports")
    outputs = {
        "bronze": bronze, "silver": spark.read.parquet(paths["silver"]),
        "quarantine": spark.read.parquet(paths["quarantine"]), TRUSTED: merged, **gold,
        "quality_report": report,
    }
    if is_publishable(report):
        for mart in ("carrier_failure_summary", "shipment_performance"):
            spark.table(mart).write.mode("overwrite").parquet(f"{run_dir}/published/{mart}")
            outputs[mart] = spark.read.parquet(f"{run_dir}/published/{mart}")
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in outputs.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline(spark, data_dir, fresh_dir(spark, "pipeline"))
