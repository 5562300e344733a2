"""Marts as sums that can be brought up to date: old fact rows are taken off, new ones added.

A fact row carries a weight ``n``: how often it is added, or below zero taken off. Sums of
weighted rows add up, so a stored mart and the sums of a load's differences give the mart a
full rebuild would. How many failed rows had a cost is kept too, as a sum of none is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.operators.dimensions import FACT_COLUMNS
from dockyard.rules import DEFAULT_RULES, Rules

BY_CARRIER = ["carrier"]
BY_MONTH = ["month", "month_name", "carrier"]
SUMS = ["total_shipments", "failed_shipments", "delivered_shipments", "failed_costs", "failed_shipping_cost",
        "delivered_costs", "successful_shipping_cost"]


def fact_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one fact has more often than the other, with ``n``, how often ``after`` has them more."""
    both = before.select(*FACT_COLUMNS, F.lit(-1).alias("n")).unionByName(
        after.select(*FACT_COLUMNS, F.lit(1).alias("n")))
    return both.groupBy(*FACT_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")


def weighted_sums(rows: DataFrame, statuses: DataFrame, carriers: DataFrame, calendar: DataFrame | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sums of weighted fact rows by carrier, or by month and carrier with a ``calendar``.

    Status and carrier dimensions must have the keys of all rows, those taken off too.
    """
    named = rows.join(statuses, "status_key").join(carriers, "carrier_key")
    if calendar is not None:
        named = named.join(calendar.select(F.col("date_key").alias("shipment_date_key"), "month", "month_name"),
                           "shipment_date_key")
    failed, delivered = (F.when(F.col("status") == label, F.col("n")).otherwise(0)
                         for label in (rules.failed_label, rules.delivered_label))
    cost = F.col("shipping_cost")

    def costs(weight: Column) -> tuple[Column, Column]:
        return F.sum(F.when(cost.isNotNull(), weight).otherwise(0)), F.sum(F.coalesce(cost, F.lit(0)) * weight.cast("int"))
    values = [F.sum("n"), F.sum(failed), F.sum(delivered), *costs(failed), *costs(delivered)]
    return named.groupBy(*(BY_CARRIER if calendar is None else BY_MONTH)).agg(*[
        v.cast("decimal(17,2)" if name.endswith("_cost") else "long").alias(name) for name, v in zip(SUMS, values)])


def added(sums: DataFrame, differences: DataFrame) -> DataFrame:
    """Stored sums with those of a load's differences; groups without shipments go."""
    keys = [c for c in sums.columns if c not in SUMS]
    return sums.unionByName(differences).groupBy(*keys).agg(*[
        F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in SUMS]).where("total_shipments > 0")


def _cost(kind: str, counted: str) -> Column:
    return F.when(F.col(counted) > 0, F.col(kind))


def failure_summary_of(sums: DataFrame) -> DataFrame:
    """The carrier failure summary that sums by carrier stand for."""
    return sums.select(
        "carrier", F.col("total_shipments").alias("total_shipments_by_carrier"), "failed_shipments",
        _cost("failed_shipping_cost", "failed_costs").alias("failed_shipping_cost_by_carrier"),
        rate_percent(F.col("failed_shipments"), F.col("total_shipments")).alias("failure_rate_by_carrier"))


def performance_of(sums: DataFrame) -> DataFrame:
    """The monthly shipment performance that sums by month and carrier stand for."""
    return sums.select(
        *BY_MONTH, "total_shipments", "failed_shipments", "delivered_shipments",
        _cost("failed_shipping_cost", "failed_costs").alias("failed_shipping_cost"),
        _cost("successful_shipping_cost", "delivered_costs").alias("successful_shipping_cost"))
