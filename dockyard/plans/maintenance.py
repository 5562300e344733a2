"""Load and maintenance jobs: idempotent table loads, the trusted-table upsert,
the incremental gold refresh and resumable manifest loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.keys import surrogate_key
from dockyard.operators import dimensions, monitoring, quality, upsert
from dockyard.operators.joins import location_spellings
from dockyard.plans.cleansing import bronze_of, cleansing_run
from dockyard.plans.gold import build_gold_tables
from dockyard.plans.publishing import quoted, text_literal
from dockyard.session import fresh_dir
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore, load_files

TRUSTED = "trusted_shipments"


def load_to_table(spark: SparkSession, files: str, table_name: str, schema: str = "default") -> DataFrame:
    """Load written Parquet files into a table of the catalog once each; one row of load figures."""
    loaded, in_table = load_files(spark, files, f"{quoted(schema)}.{table_name}")
    return spark.createDataFrame(
        [(table_name, loaded, in_table)], "table_name string, rows_loaded bigint, rows_in_table bigint")


def run_schema(spark: SparkSession) -> str:
    """A new schema whose tables lie in the work folder, for one run over a data folder."""
    path = fresh_dir(spark, "schemas")
    name = f"run_{path.rsplit('/', 1)[-1]}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION {text_literal(path)}")
    return name


def load_silver_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the feed and load the silver files into a named table of a new schema."""
    return load_to_table(spark, cleansing_run(spark, data_dir)["silver"], TRUSTED, run_schema(spark))


def load_quarantine_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the feed and load the quarantine files into a named table of a new schema."""
    return load_to_table(spark, cleansing_run(spark, data_dir)["quarantine"], "quarantine_shipments",
                         run_schema(spark))


def upsert_trusted(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Merge bronze into the stored trusted table; returns the whole merged table."""
    return merge_winners(store, upsert.upsert_winners(bronze))


def merge_winners(store: TableStore, winners: DataFrame) -> DataFrame:
    """Merge the latest row of each arrived id into the trusted table and publish the result atomically.

    The table is kept in shipment-month parts. A merge rewrites only the
    months its winners enter or leave (new arrivals cluster in recent
    months) and carries every other month's folder into the new version; the
    first merge of a table not yet kept in parts writes all months. Returns
    the whole merged table.
    """
    current = store.read(TRUSTED)
    month = upsert.shipment_month(F.col("shipment_date"))
    if store.part_folders(TRUSTED) is None:
        return store.replace_parts(TRUSTED, upsert.apply_winners(current, winners), month, None)
    # One row per month changed: a few hundred values at most, even over decades.
    months = sorted(r["month"] for r in upsert.touched_months(current, winners).collect())
    affected = store.read_parts(TRUSTED, months, current)
    return store.replace_parts(TRUSTED, upsert.apply_winners(affected, winners), month, months)


def trusted_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A table store whose trusted table starts from the data folder's trusted table."""
    store = TableStore(spark, fresh_dir(spark, "warehouse"))
    store.ensure(TRUSTED, tables.table_path(data_dir, tables.TRUSTED))
    return store


def incremental_upsert_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    store = trusted_store(spark, data_dir)
    return upsert_trusted(store, bronze_of(spark, data_dir))


def merge_checked(store: TableStore, bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Merge the records of ``bronze`` that break no declared error rule; returns those held back.

    Held-back records are stored with the ids of the rules they break. So is one row of
    counts for the run (bronze records, candidates, held back, merged), taken while the tables are
    written, so that nothing is read again for them.
    """
    applied = [r for r in quality.read_rules(rules.where((F.col("model") == TRUSTED) & (F.col("severity") == "error")))
               if r.test in ("not_null", "accepted_values")]
    landed, checked, latest = Observation(), Observation(), Observation()
    candidates = upsert.upsert_candidates(bronze.observe(landed, F.count("*").alias("bronze"))).withColumn(
        "broken_rules", upsert.broken_rules(applied))
    held = F.size("broken_rules") > 0
    stored = store.replace("candidates", candidates.observe(
        checked, F.count("*").alias("candidates"), F.count_if(held).alias("held_back")))
    winners = upsert.latest_per_id(stored.where(~held)).select(*upsert.SILVER_COLUMNS)
    merged = merge_winners(store, store.replace("arrivals", winners.observe(latest, F.count("*").alias("merged"))))
    counts = landed.get | checked.get | latest.get
    store.replace("run_counts", store.spark.createDataFrame(
        [tuple(counts.values())], ", ".join(f"{name} long" for name in counts)))
    known = merged.select("shipment_id", F.lit(True).alias("in_trusted"))
    return store.replace("held_back", stored.where(held).join(known, "shipment_id", "left").select(
        "source_file", "line_no", "shipment_id", "broken_rules", F.coalesce("in_trusted", F.lit(False)).alias("in_trusted")))


def checked_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the trusted table; returns the records held back for breaking a rule."""
    return merge_checked(trusted_store(spark, data_dir), bronze_of(spark, data_dir), tables.check_rules(spark, data_dir))


def refresh_gold(store: TableStore, previous_trusted: DataFrame, merged: DataFrame) -> DataFrame:
    """Bring stored gold tables in line with ``merged``; returns the stored fact.

    Dimensions are recomputed (they are small distincts); only fact rows of
    changed shipments, or of places whose dimension rows changed, are rebuilt.
    """
    previous_fact = store.read("fact_shipments")
    previous_places = store.read("dim_location")
    gold = {
        "dim_carrier": store.replace("dim_carrier", dimensions.dim_carrier(merged)),
        "dim_status": store.replace("dim_status", dimensions.dim_status(merged)),
        "dim_status_reason": store.replace("dim_status_reason", dimensions.dim_status_reason(merged)),
        "dim_location": store.replace("dim_location", dimensions.dim_location(merged)),
    }
    changed = upsert.changed_ids(previous_trusted, merged)
    fact = upsert.refresh_fact(previous_fact, previous_places, merged, changed, gold)
    return store.replace("fact_shipments", fact)


def gold_refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = trusted_store(spark, data_dir)
    previous = store.read(TRUSTED)
    build_gold_tables(store, previous)
    merged = upsert_trusted(store, bronze_of(spark, data_dir))
    return refresh_gold(store, previous, merged)


def resume_pending_loads(spark: SparkSession, manifest_store: TableStore, feed: DataFrame,
                         bronze_table: str) -> DataFrame:
    """Load the records of every file not yet loaded, then stamp ``loaded_at``.

    Records land in a bronze table partitioned by file with dynamic partition
    overwrite, so a load interrupted before the stamp is simply redone.
    Returns the files loaded in this run.
    """
    manifest = manifest_store.read("landed_files")
    arrived = monitoring.pending_file_loads(manifest, feed).select("source_file", F.col("arrived_at").alias("_arrived"))
    pending = arrived.select("source_file")
    pending_lines = feed.join(pending, "source_file", "left_semi")
    records = feedmod.bronze(pending_lines).withColumn("load_file", F.md5("source_file"))
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_file").parquet(bronze_table))
    now = dt.datetime.now(dt.timezone.utc)
    # A loaded file that the manifest didn't list gets a row, or it would stay pending.
    marked = manifest.join(arrived.withColumn("_now", F.lit(now)), "source_file", "full")
    stamped = marked.withColumns({"loaded_at": F.coalesce("loaded_at", "_now"),
                                  "arrived_at": F.coalesce("arrived_at", "_arrived")})
    manifest_store.replace("landed_files", stamped.select(*manifest.columns))
    return pending


def location_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places sharing a location key, and how many dimension rows the fact join finds."""
    trusted = tables.trusted(spark, data_dir)
    places = trusted.select(F.explode(F.array("origin", "destination")).alias("place")).where(
        F.col("place").isNotNull())
    usage = places.groupBy("place").agg(F.count(F.lit(1)).alias("shipments"))
    split = dimensions.split_place(usage.select("place"), "place")
    keyed = split.select("place", surrogate_key(F.col("city"), F.col("part2")).alias(
        "location_key"))
    spellings = keyed.groupBy("location_key").agg(F.count(F.lit(1)).alias("spellings"))
    dim = dimensions.dim_location(trusted)
    matches = location_spellings(dim).groupBy(F.col("_spelling").alias("place")).agg(
        F.count(F.lit(1)).alias("matches"))
    return (keyed.join(spellings, "location_key").join(matches, "place", "left")
            .join(usage, "place")
            .select("place", "location_key", "spellings",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "shipments"))
