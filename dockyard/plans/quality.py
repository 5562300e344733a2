"""Quality jobs: declared checks on the trusted table and the gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import quality
from dockyard.plans.gold import build_gold_tables, gold_store
from dockyard.session import fresh_dir
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore

TRUSTED_MODEL = "trusted_shipments"


def checked_tables(spark: SparkSession, data_dir: str,
                   store: TableStore | None = None) -> dict[str, DataFrame]:
    """The trusted table and freshly built, stored gold tables, by model name."""
    trusted = tables.trusted(spark, data_dir)
    gold = build_gold_tables(store or gold_store(spark), trusted)
    return {TRUSTED_MODEL: trusted, **gold}


def trusted_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = tables.check_rules(spark, data_dir)
    trusted = tables.trusted(spark, data_dir)
    return quality.run_checks(rules, {TRUSTED_MODEL: trusted}, {TRUSTED_MODEL})


def gold_model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = tables.check_rules(spark, data_dir)
    checked = checked_tables(spark, data_dir)
    gold_models = {r.model for r in quality.read_rules(rules) if r.model != TRUSTED_MODEL}
    return quality.run_checks(rules, checked, gold_models)


def run_quality_report(spark: SparkSession, rules: DataFrame, checked: dict[str, DataFrame],
                       report_dir: str) -> DataFrame:
    """All rules with the overall verdict, appended to a report table with the run time."""
    report = quality.with_verdict(quality.run_checks(rules, checked))
    run_at = dt.datetime.now(dt.timezone.utc)
    report.withColumn("run_at", F.lit(run_at)).write.mode("append").parquet(report_dir)
    stored = spark.read.parquet(report_dir).where(F.col("run_at") == F.lit(run_at))
    return stored.drop("run_at")


def is_publishable(report: DataFrame) -> bool:
    """The verdict of a stored report (one value, read from its first row)."""
    first = report.select("publishable").limit(1).collect()
    return bool(first and first[0][0])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = tables.check_rules(spark, data_dir)
    checked = checked_tables(spark, data_dir)
    return run_quality_report(spark, rules, checked, fresh_dir(spark, "quality_report"))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = tables.check_rules(spark, data_dir)
    return quality.unique_violations(rules, checked_tables(spark, data_dir))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = tables.check_rules(spark, data_dir)
    return quality.orphan_keys(rules, checked_tables(spark, data_dir))
