"""Gold jobs: dimensions, fact and marts over the trusted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import dimensions, marts
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.session import fresh_dir
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore

DIMENSIONS = ["dim_carrier", "dim_status", "dim_status_reason", "dim_location", "dim_date"]
GOLD_TABLES = DIMENSIONS + ["fact_shipments"]


def build_gold_tables(store: TableStore, trusted: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Replace the five dimensions and the fact, and define both marts as views of this session."""
    stored = store_gold_tables(store, trusted, rules)
    register_mart_views(store)
    return stored


def store_gold_tables(store: TableStore, trusted: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Replace the five dimensions, then the fact built from the stored dimensions.

    Each table is replaced whole and atomically. The fact reads the stored
    dimensions, so it never recomputes them.
    """
    spark = trusted.sparkSession
    built = {
        "dim_carrier": dimensions.dim_carrier(trusted),
        "dim_status": dimensions.dim_status(trusted),
        "dim_status_reason": dimensions.dim_status_reason(trusted),
        "dim_location": dimensions.dim_location(trusted),
        "dim_date": dimensions.dim_date(spark, rules),
    }
    stored = {name: store.replace(name, df) for name, df in built.items()}
    fact = dimensions.fact_shipments(trusted, stored["dim_location"], rules)
    stored["fact_shipments"] = store.replace("fact_shipments", fact)
    return stored


def register_mart_views(store: TableStore) -> None:
    """The two marts as temporary views computed from the stored tables when read."""
    summary = marts.carrier_failure_summary(
        store.read("fact_shipments"), store.read("dim_status"), store.read("dim_carrier"))
    summary.createOrReplaceTempView("carrier_failure_summary")
    performance = marts.shipment_performance(
        store.read("fact_shipments"), store.read("dim_date"), store.read("dim_status"),
        store.read("dim_carrier"))
    performance.createOrReplaceTempView("shipment_performance")


def table_sizes(stored: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of stored tables, counted with one job over their union."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in stored.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def gold_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, fresh_dir(spark, "gold"))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all gold tables from the trusted table; one row per stored table."""
    store = gold_store(spark)
    stored = build_gold_tables(store, tables.trusted(spark, data_dir))
    return table_sizes(stored)


def _gold_lazy(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dimensions.build_gold(tables.trusted(spark, data_dir))


def build_dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    store = gold_store(spark)
    return store.replace("dim_carrier", dimensions.dim_carrier(tables.trusted(spark, data_dir)))


def build_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    store = gold_store(spark)
    return store.replace("dim_status", dimensions.dim_status(tables.trusted(spark, data_dir)))


def build_dim_status_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    store = gold_store(spark)
    return store.replace("dim_status_reason",
                         dimensions.dim_status_reason(tables.trusted(spark, data_dir)))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    store = gold_store(spark)
    return store.replace("dim_location", dimensions.dim_location(tables.trusted(spark, data_dir)))


def build_fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    store = gold_store(spark)
    return build_gold_tables(store, tables.trusted(spark, data_dir))["fact_shipments"]


def carrier_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _gold_lazy(spark, data_dir)
    return marts.carrier_failure_summary(gold["fact_shipments"], gold["dim_status"],
                                         gold["dim_carrier"])


def shipment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = _gold_lazy(spark, data_dir)
    return marts.shipment_performance(gold["fact_shipments"], gold["dim_date"],
                                      gold["dim_status"], gold["dim_carrier"])
