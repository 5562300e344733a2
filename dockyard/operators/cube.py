"""Delivery figures for every combination of month, carrier and destination, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.operators.marts import count_where, sum_where
from dockyard.rules import DEFAULT_RULES, Rules

# Dimension: the flag of rows that total it.
DIMENSIONS = {"month_start": "all_months", "carrier": "all_carriers", "destination": "all_destinations"}


def lower_median(counts: Column) -> Column:
    """The smallest value that at least half of the rows don't exceed; null without any.

    ``counts`` is an array of (value, n), ascending by value.
    """
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda seen, c: seen + c.n)

    def read(done: Column, c: Column) -> Column:
        seen = done.seen + c.n
        return F.struct(seen.alias("seen"), F.coalesce(done.median, F.when(seen * 2 >= total, c.value)).alias("median"))
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("median"))
    return F.aggregate(counts, start, read, lambda done: done.median)


def dashboard_cube(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per kept combination of the dimensions; a totalled one is null and flagged.

    Shipments are first counted for each full combination and lead time. Only these counts are
    multiplied into the eight groupings, and medians come from them, so neither the grand
    total nor a large carrier gathers its shipments anywhere.
    """
    failed, delivered = F.col("status") == rules.failed_label, F.col("status") == rules.delivered_label
    counted = trusted.groupBy(
        F.trunc("shipment_date", "month").alias("month_start"), "carrier", "destination",
        F.when(delivered, F.date_diff("delivery_date", "shipment_date")).alias("lead_days"),
    ).agg(F.count("*").alias("total"), count_where(failed).alias("failed"),
          count_where(delivered).alias("delivered"), sum_where(failed, F.col("shipping_cost")).alias("cost"))
    cost_type = counted.schema["cost"].dataType
    sets = [[F.col(c) for c in (*kept, "lead_days")]
            for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, n)]
    by_lead_time = counted.groupingSets(sets, *DIMENSIONS, "lead_days").agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in DIMENSIONS.items()],
        *[F.sum(c).alias(c) for c in ("total", "failed", "delivered", "cost")])
    lead_times = F.collect_list(F.when(F.col("lead_days").isNotNull(), F.struct(
        F.col("lead_days").alias("value"), F.col("total").alias("n"))))
    keys = [c for dimension, flag in DIMENSIONS.items() for c in (flag, dimension)]
    return by_lead_time.groupBy(*keys).agg(
        F.sum("total").alias("total_shipments"), F.sum("failed").alias("failed_shipments"),
        F.sum("delivered").alias("delivered_shipments"), F.sum("cost").cast(cost_type).alias("failed_cost"),
        F.sort_array(lead_times).alias("lead_times"),
    ).select(*keys, "total_shipments", "failed_shipments", "delivered_shipments",
             rate_percent(F.col("failed_shipments"), F.col("total_shipments")).alias("failure_rate"),
             "failed_cost", lower_median(F.col("lead_times")).alias("median_lead_days"))
