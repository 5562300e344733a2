"""Read the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED = "shipment_feed"
TRUSTED = "trusted_shipments"
MANIFEST = "landed_files"
CHECK_RULES = "check_rules"
LANE_PROMISES = "lane_promises"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """The table file as a one-file glob: a streaming file source reads a folder or a glob."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRUSTED)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MANIFEST)


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHECK_RULES)


def lane_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANE_PROMISES)
