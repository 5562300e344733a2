"""Dated versions of each shipment, from the trusted table and all later arrivals.

A shipment's states follow each other in order of arrival, and equal neighbours are one
version. A window over whole shipments would send all arrivals of one id to one task, so
neighbours are compared within each hour of landing first; then only one row for each hour
goes to the shipment, which links the hours and numbers the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["shipment_date", "delivery_date", "status", "status_reason", "origin", "destination",
         "carrier", "shipping_cost"]
ARRIVAL = ["landed_at", "source_file", "line_no"]
HISTORY_COLUMNS = ["shipment_id", "version", *STATE, "valid_from", "valid_to"]
_BEFORE_ALL = -(1 << 40)


def shipment_states(trusted: DataFrame, candidates: DataFrame) -> DataFrame:
    """All states a shipment has had: its trusted row, which has no arrival, and its candidates."""
    first = trusted.select("shipment_id", *STATE, F.lit(None).cast("timestamp").alias("landed_at"),
                           F.lit(None).cast("string").alias("source_file"),
                           F.lit(None).cast("long").alias("line_no"))
    return first.unionByName(candidates.select("shipment_id", *STATE, *ARRIVAL))


def shipment_versions(states: DataFrame) -> DataFrame:
    """One row per version of each shipment: HISTORY_COLUMNS.

    ``valid_from`` is the arrival of the version's first state, null for the trusted row;
    ``valid_to`` is that of the next version, null for the last.
    """
    hour = F.coalesce(F.floor(F.unix_seconds("landed_at") / 3600), F.lit(_BEFORE_ALL))
    in_hour = Window.partitionBy("shipment_id", "hour").orderBy(*ARRIVAL)
    state = F.struct(*STATE)
    changes = (states.select("shipment_id", hour.alias("hour"), *ARRIVAL, state.alias("state"))
               .withColumn("before", F.lag("state").over(in_hour))
               .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state")))
               .withColumns({"n": F.row_number().over(in_hour), "next": F.lead("landed_at").over(in_hour)}))

    hours = changes.groupBy("shipment_id", "hour").agg(
        F.min_by("state", "n").alias("first"), F.max_by("state", "n").alias("last"), F.count("*").alias("changes"),
        F.min("landed_at").alias("first_at"), F.min(F.when(F.col("n") == 2, F.col("landed_at"))).alias("second_at"))
    of_shipment = Window.partitionBy("shipment_id").orderBy("hour")
    earlier = of_shipment.rowsBetween(Window.unboundedPreceding, -1)
    later = of_shipment.rowsBetween(1, Window.unboundedFollowing)
    linked = (hours.withColumn("goes_on", F.lag("last").over(of_shipment).eqNullSafe(F.col("first")).cast("int"))
              .withColumn("starts_at", F.when(F.col("goes_on") == 1, F.col("second_at")).otherwise(F.col("first_at")))
              .select("shipment_id", "hour", "goes_on",
                      F.coalesce(F.sum(F.col("changes") - F.col("goes_on")).over(earlier), F.lit(0)).alias("versions"),
                      F.first("starts_at", ignorenulls=True).over(later).alias("next_hour")))
    return (changes.join(linked, ["shipment_id", "hour"]).where(F.col("n") > F.col("goes_on"))
            .select("shipment_id", (F.col("versions") + F.col("n") - F.col("goes_on")).cast("int").alias("version"),
                    "state.*", F.col("landed_at").alias("valid_from"),
                    F.coalesce("next", "next_hour").alias("valid_to")))


def versions_at(versions: DataFrame, moment) -> DataFrame:
    """The versions current just before ``moment``: at most one for each shipment."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") < moment)
    return versions.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment)))
