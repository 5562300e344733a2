"""Gold tables and marts kept current after a load, from the rows that the load changed.

The fact is stored in parts of one shipment month and up to 10,000 consecutive ids. A load
rewrites the parts in which rows differ and leaves the files of all others. The same
differences bring both stored marts up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import dimensions, mart_sums, upsert
from dockyard.plans.cleansing import bronze_of
from dockyard.plans.maintenance import TRUSTED, merge_winners, trusted_store
from dockyard.sources.sinks import TableStore

FACT = "fact_shipments"
DIMENSIONS = {"dim_carrier": dimensions.dim_carrier, "dim_status": dimensions.dim_status,
              "dim_status_reason": dimensions.dim_status_reason, "dim_location": dimensions.dim_location}
#: Last characters of an id that shipments of one part may differ in.
BLOCK_DIGITS = 4


def id_block(shipment_id: Column) -> Column:
    """The id without its last characters, empty if it has no more than these."""
    return F.substring(shipment_id, F.lit(1), F.greatest(F.char_length(shipment_id) - BLOCK_DIGITS, F.lit(0)))


def fact_part() -> Column:
    """The part a fact row is kept in."""
    return F.concat_ws("-", upsert.shipment_month(F.col("shipment_date")), id_block(F.col("shipment_id")))


def build_gold_parts(store: TableStore) -> DataFrame:
    """Store dimensions, the fact in parts and the sums of both marts over the stored trusted table.

    Returns the stored fact.
    """
    trusted = store.read(TRUSTED)
    dims = {name: store.replace(name, build(trusted)) for name, build in DIMENSIONS.items()}
    fact = store.replace_parts(FACT, dimensions.fact_shipments(trusted, dims["dim_location"]), fact_part(), None)
    for name, sums in _sums(fact.withColumn("n", F.lit(1)), dims["dim_status"], dims["dim_carrier"]).items():
        store.replace(name, sums)
    return fact


def _sums(rows: DataFrame, statuses: DataFrame, carriers: DataFrame) -> dict[str, DataFrame]:
    calendar = dimensions.dim_date(rows.sparkSession)
    return {"carrier_failure_summary": mart_sums.weighted_sums(rows, statuses, carriers),
            "shipment_performance": mart_sums.weighted_sums(rows, statuses, carriers, calendar)}


def refresh_gold_parts(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Merge new records and bring all stored gold tables and marts up to date.

    Returns the fact rows that differ, with ``n`` as in ``fact_differences``. Loading the same
    records again changes nothing.
    """
    previous, old_dims = store.read(TRUSTED), {name: store.read(name) for name in DIMENSIONS}
    winners = store.replace("arrivals", upsert.upsert_winners(bronze))
    changed = upsert.changed_ids(previous, winners)
    merged = merge_winners(store, winners)
    dims = {name: store.replace(name, build(merged)) for name, build in DIMENSIONS.items()}

    affected = store.replace("affected_ids", upsert.affected_ids(
        old_dims["dim_location"], merged, changed, dims["dim_location"]))
    fact = store.read(FACT)
    rebuilt = store.replace("rebuilt_rows", dimensions.fact_shipments(
        merged.join(affected, "shipment_id", "left_semi"), dims["dim_location"]).select(*dimensions.FACT_COLUMNS))
    differences = store.replace("fact_differences", mart_sums.fact_differences(
        fact.join(affected, "shipment_id", "left_semi"), rebuilt))

    # One name for each part that changed.
    parts = sorted(row[0] for row in differences.select(fact_part()).distinct().collect())
    if parts:
        kept = store.read_parts(FACT, parts, fact).select(*dimensions.FACT_COLUMNS).join(
            affected, "shipment_id", "left_anti")
        touched = differences.select(fact_part().alias("_part")).distinct()
        coming = rebuilt.join(touched, fact_part() == F.col("_part"), "left_semi")
        store.write_parts(FACT, kept.unionByName(coming), fact_part(), parts)
        known = {name: old_dims[name].unionByName(dims[name]).distinct() for name in ("dim_status", "dim_carrier")}
        for name, sums in _sums(differences, known["dim_status"], known["dim_carrier"]).items():
            store.replace(name, mart_sums.added(store.read(name), sums))
    return differences


def _loaded(spark: SparkSession, data_dir: str) -> tuple[TableStore, DataFrame, DataFrame, DataFrame]:
    """The store after a load; fact and monthly mart before it; the differences it made."""
    store = trusted_store(spark, data_dir)
    fact = build_gold_parts(store)
    performance = store.read("shipment_performance")
    return store, fact, performance, refresh_gold_parts(store, bronze_of(spark, data_dir))


def refresh_changed_fact_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts of the fact before and after the feed is merged, and which of them were rewritten.

    A part's rows afterwards are those before and what the differences add or take off, so the
    many small parts just written aren't read again.
    """
    _, before, _, differences = _loaded(spark, data_dir)

    def counted(rows: DataFrame, n_before: Column, n_after: Column, differs: bool) -> DataFrame:
        return rows.select(F.year("shipment_date").alias("year"), F.month("shipment_date").alias("month"),
                           id_block(F.col("shipment_id")).alias("id_block"), n_before.cast("long").alias("rows_before"),
                           n_after.cast("long").alias("rows_after"), F.lit(differs).alias("changed"))
    rows = counted(before, F.lit(1), F.lit(1), False).unionByName(counted(differences, F.lit(0), F.col("n"), True))
    return rows.groupBy("year", "month", "id_block").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"), F.max("changed").alias("changed"))


def restate_marts_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published monthly figures before and after the feed is merged."""
    store, _, before, _ = _loaded(spark, data_dir)
    figures = {"total": "total_shipments", "failed": "failed_shipments", "delivered": "delivered_shipments",
               "failed_cost": "failed_shipping_cost"}

    def named(sums: DataFrame, suffix: str) -> DataFrame:
        return mart_sums.performance_of(sums).select("month", "carrier", *[
            F.col(c).alias(f"{name}_{suffix}") for name, c in figures.items()])
    both = named(before, "before").join(named(store.read("shipment_performance"), "after"), ["month", "carrier"], "full")
    return both.select("month", "carrier", *[
        (F.col(c) if name == "failed_cost" else F.coalesce(c, F.lit(0))).alias(c)
        for name in figures for c in (f"{name}_before", f"{name}_after")])
