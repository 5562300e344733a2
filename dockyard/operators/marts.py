"""Marts over the stored star schema.

Both marts read the fact and inner-join the status and carrier dimensions (and
the calendar for the monthly mart), so shipments whose keys are NULL drop out.
All measures of a mart are computed in one aggregation, which Spark splits
into map-side partial and final steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.rules import DEFAULT_RULES, Rules


def count_where(cond: Column) -> Column:
    """Rows meeting ``cond``; 0 when none."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL when none."""
    return F.sum(F.when(cond, value))


def carrier_failure_summary(fact: DataFrame, dim_status: DataFrame, dim_carrier: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per carrier: shipments, failures, failed cost and failure rate."""
    joined = fact.join(dim_status, "status_key").join(
        dim_carrier, "carrier_key")
    failed = F.col("status") == rules.failed_label
    agg = joined.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments_by_carrier"),
        count_where(failed).alias("failed_shipments"),
        sum_where(failed, F.col("shipping_cost")).alias("failed_shipping_cost_by_carrier"),
    )
    return agg.withColumn(
        "failure_rate_by_carrier",
        rate_percent(F.col("failed_shipments"), F.col("total_shipments_by_carrier")))


def shipment_performance(fact: DataFrame, dim_date: DataFrame, dim_status: DataFrame,
                         dim_carrier: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month of the shipment date (without year) and carrier: outcomes and costs."""
    calendar = dim_date.select(F.col("date_key").alias("shipment_date_key"), "month", "month_name")
    joined = (fact.join(F.broadcast(calendar), "shipment_date_key")
              .join(dim_status, "status_key")
              .join(dim_carrier, "carrier_key"))
    failed = F.col("status") == rules.failed_label
    delivered = F.col("status") == rules.delivered_label
    return joined.groupBy("month", "month_name", "carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(failed).alias("failed_shipments"),
        count_where(delivered).alias("delivered_shipments"),
        sum_where(failed, F.col("shipping_cost")).alias("failed_shipping_cost"),
        sum_where(delivered, F.col("shipping_cost")).alias("successful_shipping_cost"),
    )
