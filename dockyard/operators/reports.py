"""Delivery and failure reports over the trusted shipment table.

Each report is one grouped aggregation (map-side combined) followed, where
needed, by a window over the small aggregated result. Global totals are
joined as a one-row broadcast rather than computed with an unpartitioned
window, so no step funnels all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.functions import dates
from dockyard.functions.rates import money_mean, money_rate_percent, rate_percent
from dockyard.functions.text import base_reason, has_note
from dockyard.operators.marts import count_where, sum_where
from dockyard.rules import DEFAULT_RULES, Rules


def _failed(rules: Rules) -> Column:
    return F.col("status") == rules.failed_label


def _delivered(rules: Rules) -> Column:
    return F.col("status") == rules.delivered_label


def failure_measures(rules: Rules = DEFAULT_RULES) -> list[Column]:
    return [F.count(F.lit(1)).alias("total_shipments"),
            count_where(_failed(rules)).alias("failed_shipments")]


def with_failure_rate(df: DataFrame, name: str = "failure_rate") -> DataFrame:
    return df.withColumn(name, rate_percent(F.col("failed_shipments"), F.col("total_shipments")))


def failure_rates_by(df: DataFrame, keys: list[Column | str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """total_shipments, failed_shipments and failure_rate per group."""
    return with_failure_rate(df.groupBy(*keys).agg(*failure_measures(rules)))


def attach_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame to every row (broadcast equi-join on a constant)."""
    one = totals.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def _year_month(col: str = "shipment_date") -> list[Column]:
    return [F.year(col).alias("year"), F.month(col).alias("month")]


def kpi_summary(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = trusted.agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(_failed(rules)).alias("failed_shipments"),
        count_where(_delivered(rules)).alias("delivered_shipments"),
        sum_where(_failed(rules), F.col("shipping_cost")).alias("failure_cost"),
    )
    return out.select("total_shipments", "failed_shipments", "delivered_shipments",
                      rate_percent(F.col("failed_shipments"), F.col("total_shipments")).alias("failure_rate"),
                      "failure_cost")


def failures_by_reason(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    failed = trusted.where(_failed(rules))
    per_reason = failed.groupBy("status_reason").agg(
        F.count(F.lit(1)).alias("failed_shipments"),
        F.sum("shipping_cost").alias("failed_cost"))
    total = failed.agg(F.count(F.lit(1)).alias("_all_failed"))
    return attach_total(per_reason, total).select(
        "status_reason", "failed_shipments", "failed_cost",
        rate_percent(F.col("failed_shipments"), F.col("_all_failed")).alias("share_of_failures"))


def worst_carriers(trusted: DataFrame, k: int = 3, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` carriers with the highest failure rate, ties by name; a top-k, not a full sort."""
    rates = failure_rates_by(trusted.where(F.col("carrier").isNotNull()), ["carrier"], rules)
    top = rates.orderBy(F.col("failure_rate").desc(), F.col("carrier").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("failure_rate").desc(), F.col("carrier"))))
    return ranked.select("rank", "carrier", "total_shipments", "failed_shipments", "failure_rate")


def failures_by_month(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    dated = trusted.where(F.col("shipment_date").isNotNull())
    return failure_rates_by(dated, _year_month(), rules)


def failures_by_week(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    dated = trusted.where(F.col("shipment_date").isNotNull())
    keys = [dates.iso_week_year(F.col("shipment_date")).alias("iso_year"),
            F.weekofyear("shipment_date").alias("iso_week")]
    return failure_rates_by(dated, keys, rules)


def failures_by_weekday(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    dated = trusted.where(F.col("shipment_date").isNotNull())
    keys = [dates.weekday_sunday0(F.col("shipment_date")).alias("day_of_week"),
            dates.day_abbrev(F.col("shipment_date")).alias("day_name")]
    return failure_rates_by(dated, keys, rules)


def weekend_vs_weekday_failures(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    dated = trusted.where(F.col("shipment_date").isNotNull())
    key = dates.weekday_sunday0(F.col("shipment_date")).isin(0, 6).alias("is_weekend")
    return failure_rates_by(dated, [key], rules)


def failure_reason_trend(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Failures per reason and month of the calendar year, empty months as 0, with the change."""
    year = rules.calendar_start.year
    failed = trusted.where(_failed(rules) & (F.year("shipment_date") == year)
                           & F.col("status_reason").isNotNull())
    counts = failed.groupBy("status_reason", F.month("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("failures"))
    grid = failed.select("status_reason").distinct().select(
        "status_reason", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    filled = grid.join(counts, ["status_reason", "month"], "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("long"))
    prev = F.lag("failures").over(Window.partitionBy("status_reason").orderBy("month"))
    return filled.withColumn("previous_failures", prev).withColumn(
        "change", F.col("failures") - F.col("previous_failures")).select(
        "status_reason", F.col("month").cast("int").alias("month"), "failures",
        "previous_failures", "change")


def shipment_performance_by_year(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = trusted.where(F.col("shipment_date").isNotNull() & F.col("carrier").isNotNull())
    return rows.groupBy(*_year_month(), "carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_where(_failed(rules)).alias("failed_shipments"),
        count_where(_delivered(rules)).alias("delivered_shipments"),
        sum_where(_failed(rules), F.col("shipping_cost")).alias("failed_shipping_cost"),
        sum_where(_delivered(rules), F.col("shipping_cost")).alias("successful_shipping_cost"),
    )


def failure_cost_share_by_carrier(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = trusted.where(_failed(rules) & F.col("carrier").isNotNull()
                         & F.col("shipping_cost").isNotNull())
    per_carrier = rows.groupBy("carrier").agg(F.sum("shipping_cost").alias("failed_cost"))
    total = rows.agg(F.sum("shipping_cost").alias("_all_cost"))
    return attach_total(per_carrier, total).select(
        "carrier", "failed_cost",
        money_rate_percent(F.col("failed_cost"), F.col("_all_cost")).alias("cost_share"))


def delivery_lead_time_by_carrier(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = _deliveries(trusted, rules)
    return rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("lead_days").alias("min_days"),
        F.max("lead_days").alias("max_days"),
        F.avg("lead_days").cast("double").alias("avg_days"))


def carrier_scorecard(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per carrier and shipment month: volume, failures, deliveries, failure rate,
    average lead time of deliveries, total cost and cost per priced shipment (to the cent).

    One grouped aggregation; the lead time counts only delivered shipments
    with both dates, the cost average only priced shipments.
    """
    dated = trusted.where(F.col("shipment_date").isNotNull())
    lead = F.when(_delivered(rules) & F.col("delivery_date").isNotNull(),
                  F.datediff("delivery_date", "shipment_date"))
    card = dated.groupBy("carrier", *_year_month()).agg(
        *failure_measures(rules),
        count_where(_delivered(rules)).alias("delivered_shipments"),
        F.avg(lead).cast("double").alias("avg_lead_days"),
        F.sum("shipping_cost").alias("total_cost"),
        F.count("shipping_cost").alias("_priced"))
    card = card.withColumn("cost_per_shipment", money_mean(F.col("total_cost"), F.col("_priced")))
    return with_failure_rate(card).select(
        "carrier", "year", "month", "total_shipments", "failed_shipments", "failure_rate",
        "delivered_shipments", "avg_lead_days", "total_cost", "cost_per_shipment")


def _deliveries(trusted: DataFrame, rules: Rules) -> DataFrame:
    rows = trusted.where(_delivered(rules) & F.col("shipment_date").isNotNull()
                         & F.col("delivery_date").isNotNull())
    return rows.withColumn("lead_days", F.datediff("delivery_date", "shipment_date").cast("int"))


def lead_time_quantiles(trusted: DataFrame, accuracy: int = 10000,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th percentile of lead time (mergeable sketches, no sort)."""
    rows = _deliveries(trusted, rules)
    qs = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    agg = rows.groupBy("carrier", *_year_month()).agg(
        F.count(F.lit(1)).alias("deliveries"), qs.alias("_q"))
    return agg.select("carrier", "year", "month", "deliveries",
                      F.col("_q")[0].cast("int").alias("p50_days"),
                      F.col("_q")[1].cast("int").alias("p90_days"))


def failure_rate_by_lane(trusted: DataFrame, min_shipments: int = 30,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = trusted.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return failure_rates_by(rows, ["origin", "destination"], rules).where(
        F.col("total_shipments") >= min_shipments)


def failure_rate_by_origin(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    agg = trusted.groupBy("origin").agg(
        *failure_measures(rules), sum_where(_failed(rules), F.col("shipping_cost")).alias("failed_cost"))
    return with_failure_rate(agg).select(
        "origin", "total_shipments", "failed_shipments", "failure_rate", "failed_cost")


def carrier_monthly_rank(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = trusted.where(F.col("carrier").isNotNull() & F.col("shipment_date").isNotNull())
    rates = failure_rates_by(rows, [*_year_month(), "carrier"], rules)
    w = Window.partitionBy("year", "month").orderBy(F.col("failure_rate").desc())
    return rates.withColumn("rank_in_month", F.rank().over(w))


def cumulative_failures_by_carrier(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = trusted.where(F.col("carrier").isNotNull() & F.col("shipment_date").isNotNull())
    monthly = rows.groupBy("carrier", *_year_month()).agg(
        F.count(F.lit(1)).alias("_shipments"), count_where(_failed(rules)).alias("month_failed"))
    w = Window.partitionBy("carrier").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "carrier", "year", "month", "month_failed",
        F.sum("_shipments").over(w).cast("long").alias("cumulative_shipments"),
        F.sum("month_failed").over(w).cast("long").alias("cumulative_failed"))


def rolling_7day_failure_rate(trusted: DataFrame, days: int = 7,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trailing calendar-day window, computed by spreading each day to the days it covers.

    Each daily total is exploded into the ``days`` window ends it belongs to and
    summed per end day: a distributed aggregation instead of an ordered window
    over the whole table.
    """
    daily = trusted.where(F.col("shipment_date").isNotNull()).groupBy("shipment_date").agg(
        F.count(F.lit(1)).alias("day_shipments"), count_where(_failed(rules)).alias("_day_failed"))
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "shipment_date",
        "day_shipments", "_day_failed",
    ).select(F.date_add("shipment_date", F.col("_k")).alias("shipment_date"),
             F.col("day_shipments").alias("_s"), F.col("_day_failed").alias("_f"))
    windows = spread.groupBy("shipment_date").agg(
        F.sum("_s").cast("long").alias("window_shipments"),
        F.sum("_f").cast("long").alias("window_failed"))
    return daily.join(windows, "shipment_date").select(
        "shipment_date", "day_shipments", "window_shipments", "window_failed",
        rate_percent(F.col("window_failed"), F.col("window_shipments")).alias("window_rate"))


def cost_band_failure_rates(trusted: DataFrame, width: int = 25,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = trusted.where(F.col("shipping_cost").isNotNull())
    band = (F.floor(F.col("shipping_cost") / width) * width).cast("decimal(7,2)").alias("band_start")
    return failure_rates_by(rows, [band], rules)


def carrier_destination_pools(trusted: DataFrame) -> DataFrame:
    rows = trusted.where(F.col("carrier").isNotNull() & F.col("destination").isNotNull())
    pairs = rows.groupBy("carrier", "destination").agg(F.count(F.lit(1)).alias("shipments"))
    per_carrier = Window.partitionBy("carrier")
    ranked = Window.partitionBy("carrier").orderBy(F.col("shipments").desc(), F.col("destination"))
    return pairs.select(
        "carrier", "destination", "shipments",
        rate_percent(F.col("shipments"), F.sum("shipments").over(per_carrier)).alias("share"),
        F.row_number().over(ranked).alias("rank_in_carrier"))


def out_of_calendar_shipments(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    inside = dates.in_calendar(F.col("shipment_date"), rules.calendar_start, rules.calendar_end)
    rows = trusted.where(~inside)
    return rows.groupBy(F.year("shipment_date").alias("year"), "carrier").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("shipping_cost").alias("cost"))


def failure_reason_categories(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    failed = trusted.where(_failed(rules))
    return failed.groupBy(base_reason(F.col("status_reason")).alias("category")).agg(
        F.count(F.lit(1)).alias("failed_shipments"),
        count_where(has_note(F.col("status_reason"))).alias("with_note"))
