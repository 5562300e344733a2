"""Shipment history jobs: dated versions, KPIs as they stood, records that never got in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.operators import cleanse, history, upsert
from dockyard.plans.cleansing import bronze_of
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.session import fresh_dir
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore


def store_history(store: TableStore, trusted: DataFrame, bronze: DataFrame) -> DataFrame:
    """Replace the stored history with that of ``trusted`` and all records of ``bronze``."""
    states = history.shipment_states(trusted, upsert.upsert_candidates(bronze))
    return store.replace("shipment_history", history.shipment_versions(states).select(*history.HISTORY_COLUMNS))


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every shipment, with the time from and to which it was current."""
    return store_history(TableStore(spark, fresh_dir(spark, "history")), tables.trusted(spark, data_dir),
                         bronze_of(spark, data_dir))


def monthly_kpis(versions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The headline KPIs as known at the end of each month, from the first arrival to the last.

    A version counts from the month it began to the one before it was replaced. So it
    is added to one month and taken from another, and the figures are running sums over months.
    """
    def month_of(moment: str):
        return F.year(moment) * 12 + F.month(moment) - 1
    failed, delivered = F.col("status") == rules.failed_label, F.col("status") == rules.delivered_label
    cost = F.when(failed, F.col("shipping_cost"))
    figures = {"total_shipments": F.lit(1), "failed_shipments": failed.cast("int"), "costs": cost.isNotNull().cast("int"),
               "delivered_shipments": delivered.cast("int"), "failure_cost": F.coalesce(cost, F.lit(0)),
               "changed_later": F.col("valid_to").isNotNull().cast("int")}
    span = versions.agg(F.min(month_of("valid_from")).alias("first_month"), F.max(month_of("valid_from")).alias("last_month"))
    months = span.where("first_month is not null").select(F.explode(F.sequence("first_month", "last_month")).alias("m"))
    moves = versions.select(F.explode(F.array(
        F.struct(month_of("valid_from").alias("m"), F.lit(1).alias("sign")),
        F.struct(month_of("valid_to").alias("m"), F.lit(-1).alias("sign")))).alias("move"), "valid_to",
        *[F.coalesce(value, F.lit(0)).alias(name) for name, value in figures.items()]).where(
        (F.col("move.sign") == 1) | F.col("valid_to").isNotNull())
    changes = moves.groupBy("move.m").agg(*[F.sum(F.col(f) * F.col("move.sign")).alias(f) for f in figures])
    # One row for each month from here on; those trusted before the first arrival have no month and come first.
    so_far = Window.orderBy(F.asc_nulls_first("m"))
    known = changes.join(months, "m", "full").select("m", *[F.sum(f).over(so_far).alias(f) for f in figures])
    return known.where("m is not null").select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
        *[F.coalesce(f, F.lit(0)).cast("long").alias(f) for f in ("total_shipments", "failed_shipments", "delivered_shipments")],
        rate_percent(F.col("failed_shipments"), F.col("total_shipments")).alias("failure_rate"),
        F.when(F.col("costs") > 0, F.col("failure_cost")).cast("decimal(17,2)").alias("failure_cost"),
        F.coalesce("changed_later", F.lit(0)).cast("long").alias("changed_later"))


def kpis_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs at each month's end, from what had landed by then."""
    return monthly_kpis(shipment_history(spark, data_dir))


def unrecovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records whose shipment isn't in the trusted table, not even after merging them.

    An id is in the merged table if it was trusted before or any of its records is fit for it.
    """
    bronze = bronze_of(spark, data_dir)
    known = tables.trusted(spark, data_dir).select("shipment_id").unionByName(
        upsert.upsert_candidates(bronze).select("shipment_id")).distinct().withColumnRenamed("shipment_id", cleanse.ID)
    return cleanse.quarantine_flags(bronze).join(known, cleanse.ID, "left_anti").select(
        "source_file", "line_no", "landed_at", F.col(cleanse.ID).alias("shipment_id"), "quarantined")
