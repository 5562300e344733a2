"""Streaming counts over the landing feed: hourly inflow and the daily late split.

Each micro-batch stores the keys of its lines, and readers count every key
once over all batches. So a copied line counts once and a late file counts in
full, however late it lands, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.dates import utc_hour_start, utc_midnight_seconds
from dockyard.sources.feed import data_lines, parse_lines, with_line_shape
from dockyard.streaming.cleansing_stream import feed_stream
from dockyard.streaming.sinks import batch_writer, read_batches
from dockyard.streaming.sinks import trigger_options as _trigger

HOURLY_SCHEMA = ("window_start timestamp, source_file string, line_no bigint, well_formed boolean, "
                 "copies bigint")
DAILY_SCHEMA = "source_file string, line_no bigint, shipment_date date, late boolean"


def start_landing_counts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = False):
    """Store each batch's lines by UTC landing hour, with their number of copies."""
    def write(batch: DataFrame, batch_id: int) -> None:
        shaped = with_line_shape(batch.withColumn("window_start", utc_hour_start(F.col("landed_at"))))
        keys = shaped.groupBy("window_start", "source_file", "line_no", "well_formed").agg(
            F.count(F.lit(1)).alias("copies"))
        batch_writer(f"{out_dir}/hourly")(keys, batch_id)
    return (feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(available_now)).start())


def stored_landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines, files, distinct data lines and malformed ones per UTC landing hour."""
    keys = read_batches(spark, f"{out_dir}/hourly", HOURLY_SCHEMA)
    lines = keys.groupBy("window_start", "source_file", "line_no").agg(
        F.sum("copies").alias("copies"), F.bool_and("well_formed").alias("well_formed"))
    # Files first: an hour's lines are then summed, not gathered.
    files = lines.groupBy("window_start", "source_file").agg(
        F.sum("copies").alias("lines"), F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if((F.col("line_no") > 1) & ~F.col("well_formed")).alias("malformed"))
    return files.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.sum("malformed").cast("long").alias("malformed"))


def _late_split_writer(out_dir: str, days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.unix_seconds("landed_at") >= utc_midnight_seconds(F.col("shipment_date")) + days * 86400
        flagged = (parse_lines(data_lines(batch)).where(F.col("shipment_date").isNotNull())
                   .withColumn("late", late).persist())
        batch_writer(f"{out_dir}/late")(flagged.where("late").drop("late"), batch_id)
        batch_writer(f"{out_dir}/daily")(
            flagged.select("source_file", "line_no", "shipment_date", "late"), batch_id)
        flagged.unpersist()
    return write


def start_late_split_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            days: int = 8, max_files_per_trigger: int | None = None,
                            available_now: bool = False):
    """Bronze rows per shipment day; rows landing ``days`` or more after 00:00 UTC of
    their shipment day go to a separate late-arrivals output."""
    return (feed_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(_late_split_writer(out_dir, days))
            .option("checkpointLocation", checkpoint)
            .trigger(**_trigger(available_now)).start())


def stored_daily_split(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir}/daily", DAILY_SCHEMA).drop("batch").distinct()
    return rows.groupBy("shipment_date").agg(
        F.count_if(~F.col("late")).alias("on_time_rows"), F.count_if("late").alias("late_rows"))


def stored_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late").drop("batch").distinct()
