"""Monitoring of the landing zone and the cleansing outcome.

Daily quarantine volume and spike alerts, per-file yield, manifest
reconciliation and the list of files still waiting to be loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions import dates
from dockyard.functions.rates import rate_percent
from dockyard.operators.cleanse import bronze_outcomes, quarantine_flags
from dockyard.operators.marts import count_where
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.sources.feed import split_line_shape


def quarantine_volume_daily(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bronze and quarantined rows per UTC landing day, with the quarantine rate."""
    flags = quarantine_flags(bronze, rules)
    daily = flags.groupBy(dates.utc_day(F.col("landed_at")).alias("landed_day")).agg(
        F.count(F.lit(1)).alias("bronze_rows"), count_where(F.col("quarantined")).alias("quarantined_rows"))
    return daily.withColumn("quarantine_rate",
                            rate_percent(F.col("quarantined_rows"), F.col("bronze_rows")))


def quarantine_spike_alerts(daily: DataFrame, lookback_days: int = 28, min_days: int = 7,
                            sigmas: float = 3.0) -> DataFrame:
    """Days whose quarantine rate exceeds the mean of the previous ``lookback_days``
    calendar days (those with a row) by ``sigmas`` population standard deviations.

    Each day's rate is spread to the days whose baseline it belongs to and
    aggregated there, so the baseline is a distributed aggregation.
    """
    rates = daily.select("landed_day", F.col("quarantine_rate").cast("double").alias("rate"))
    spread = rates.select(
        F.explode(F.sequence(F.lit(1), F.lit(lookback_days))).alias("_k"), "landed_day", "rate",
    ).select(F.date_add("landed_day", F.col("_k")).alias("landed_day"), F.col("rate").alias("_r"))
    baseline = spread.groupBy("landed_day").agg(
        F.count(F.lit(1)).alias("_days"), F.avg("_r").alias("baseline_mean"),
        F.stddev_pop("_r").alias("baseline_sd"))
    joined = rates.join(baseline, "landed_day")
    alerts = joined.where((F.col("_days") >= min_days)
                          & (F.col("rate") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
    return alerts.select("landed_day", F.col("rate").alias("quarantine_rate"),
                         "baseline_mean", "baseline_sd")


def silver_yield_by_file(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = bronze_outcomes(bronze, rules)
    per_file = out.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"), count_where(F.col("in_silver")).alias("silver_rows"),
        count_where(F.col("quarantined")).alias("quarantined_rows"))
    return per_file.withColumn("yield_percent",
                               rate_percent(F.col("silver_rows"), F.col("bronze_rows")))


def feed_file_stats(feed: DataFrame) -> DataFrame:
    """Per landed file: distinct data lines, well-formed records and latest landing time."""
    shaped = split_line_shape(feed)
    stats = shaped.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        count_where(F.col("well_formed")).alias("records"),
        count_where(~F.col("well_formed")).alias("malformed_lines"))
    landed = feed.groupBy("source_file").agg(F.max("landed_at").alias("last_landed_at"))
    return landed.join(stats, "source_file", "left").fillna(
        0, ["data_lines", "records", "malformed_lines"])


def file_manifest_reconciliation(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Files whose declared rows disagree with what landed, or that one side lacks."""
    stats = feed_file_stats(feed).withColumn("_in_feed", F.lit(True))
    listed = manifest.select("source_file", "declared_rows").withColumn("_in_manifest", F.lit(True))
    both = listed.join(stats, "source_file", "full_outer")
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    in_manifest = F.coalesce(F.col("_in_manifest"), F.lit(False))
    arrived = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    declared = F.col("declared_rows")
    issue = (F.when(~in_feed, "unlisted_data")
             .when(~in_manifest | declared.isNull(), "undeclared")
             .when(declared > arrived, "missing_lines")
             .when(declared < arrived, "extra_lines"))
    return both.select(
        "source_file", declared.alias("declared_rows"), arrived.alias("arrived_lines"),
        F.coalesce(F.col("malformed_lines"), F.lit(0)).cast("long").alias("malformed_lines"),
        issue.alias("issue")).where(F.col("issue").isNotNull())


def pending_file_loads(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Files not yet loaded (manifest ``loaded_at`` NULL, or absent from the manifest)."""
    stats = feed_file_stats(feed)
    listed = manifest.select("source_file", "arrived_at", "loaded_at")
    both = listed.join(stats, "source_file", "full_outer")
    pending = both.where(F.col("loaded_at").isNull())
    return pending.select(
        "source_file",
        F.coalesce(F.col("arrived_at"), F.col("last_landed_at")).alias("arrived_at"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))
