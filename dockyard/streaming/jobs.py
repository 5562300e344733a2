"""Streaming jobs run to completion over a data folder's landing table.

Each job streams the landing table with an ``availableNow`` trigger (every
file present is processed, then the query stops) and returns what its sinks
stored. Checkpoints and outputs go to a fresh folder under the work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.session import fresh_dir
from dockyard.sources import tables
from dockyard.streaming import cleansing_stream, counts_stream


def run_to_completion(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _source(data_dir: str) -> str:
    return tables.table_glob(data_dir, tables.FEED)


def cleansing_outputs(spark: SparkSession, data_dir: str) -> str:
    out = fresh_dir(spark, "stream_cleansing")
    run_to_completion(cleansing_stream.start_cleansing_stream(
        spark, _source(data_dir), out, f"{out}/_checkpoint", available_now=True))
    return out


def stream_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing_stream.stored_silver(spark, cleansing_outputs(spark, data_dir))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing_stream.stored_quarantine(spark, cleansing_outputs(spark, data_dir))


def stream_carrier_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing_stream.stored_carrier_status_counts(spark, cleansing_outputs(spark, data_dir))


def stream_landing_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_landing_counts")
    run_to_completion(counts_stream.start_landing_counts_stream(
        spark, _source(data_dir), out, f"{out}/_checkpoint", available_now=True))
    return counts_stream.stored_landing_counts(spark, out)


def stream_daily_shipments_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream_late_split")
    run_to_completion(counts_stream.start_late_split_stream(
        spark, _source(data_dir), out, f"{out}/_checkpoint", available_now=True))
    return counts_stream.stored_daily_split(spark, out)
