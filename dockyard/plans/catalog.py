"""The data catalog of all layers, from bronze to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators import cleanse, dimensions
from dockyard.operators.catalog import describe_tables
from dockyard.plans.cleansing import cleansing_run
from dockyard.sources import tables


def data_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, rows, missing and distinct values of the four layers and the six gold tables."""
    paths = cleansing_run(spark, data_dir)
    layers = {name: spark.read.parquet(paths[name]) for name in ("bronze", "quarantine", "silver")}
    layers["staging"] = cleanse.staging(layers["bronze"])
    return describe_tables(layers | dimensions.build_gold(tables.trusted(spark, data_dir)))
