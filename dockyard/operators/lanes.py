"""Carriers measured against what was promised and against what was to be expected.

Shipments are counted by lane, month and lead time before promises or usual rates are
looked up, so the joins see counts, not shipments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.operators.marts import count_where
from dockyard.rules import DEFAULT_RULES, Rules

_MONTH = {"year": F.year, "month": F.month}


def promised_deliveries(trusted: DataFrame, promises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deliveries counted by carrier, month and lead time, with their lane's promised days, if any.

    If a lane has several promises, the shortest counts.
    """
    delivered = trusted.where((F.col("status") == rules.delivered_label) & F.col("delivery_date").isNotNull()
                              & F.col("shipment_date").isNotNull())
    counted = delivered.groupBy(
        "carrier", "origin", "destination", *[f("shipment_date").alias(c) for c, f in _MONTH.items()],
        F.date_diff("delivery_date", "shipment_date").alias("lead_days")).agg(F.count("*").alias("n"))
    shortest = promises.where(F.col("promised_days").isNotNull()).groupBy("origin", "destination").agg(
        F.min("promised_days").alias("promised_days"))
    return counted.join(shortest, ["origin", "destination"], "left").withColumn(
        "days_late", F.col("lead_days") - F.col("promised_days"))


def sla_breaches(trusted: DataFrame, promises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Late deliveries by carrier and month: how many, and by how many days."""
    late = promised_deliveries(trusted, promises, rules).where("days_late > 0")
    return late.groupBy("carrier", *_MONTH).agg(
        F.sum("n").alias("breaches"), F.sum(F.col("n") * F.col("days_late")).alias("total_days_late"),
        F.max("days_late").cast("long").alias("max_days_late"))


def on_time_share(trusted: DataFrame, promises: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of the deliveries with a promise that kept it, by carrier and month."""
    def deliveries(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0))
    counted = promised_deliveries(trusted, promises, rules).groupBy("carrier", *_MONTH).agg(
        F.sum("n").alias("deliveries"), deliveries(F.col("promised_days").isNotNull()).alias("promised_deliveries"),
        deliveries(F.col("days_late") <= 0).alias("on_time_deliveries"))
    return counted.withColumn("on_time_share", rate_percent(F.col("on_time_deliveries"), F.col("promised_deliveries")))


def failures_vs_expected(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each carrier's failures against those usual for the destinations and months it served.

    The usual share is that of all carriers together (indirect standardisation), so over
    all carriers expected failures add up to the actual ones. Shipments without carrier,
    destination or shipment date are left out.
    """
    place = ["destination", *_MONTH]
    served = (trusted.dropna(subset=["carrier", "destination", "shipment_date"])
              .groupBy("carrier", "destination", *[f("shipment_date").alias(c) for c, f in _MONTH.items()])
              .agg(F.count("*").alias("n"), count_where(F.col("status") == rules.failed_label).alias("failed")))
    usual = served.groupBy(*place).agg((F.sum("failed") / F.sum("n")).alias("share"))
    totals = served.join(usual, place).groupBy("carrier").agg(
        F.sum("n").alias("total_shipments"), F.sum("failed").alias("failed_shipments"),
        F.sum(F.col("n") * F.col("share")).alias("expected_failures"))
    return totals.withColumn("failure_index", F.when(
        F.col("expected_failures") > 0, F.col("failed_shipments") / F.col("expected_failures")))
