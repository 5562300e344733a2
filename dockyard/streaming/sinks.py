"""Exactly-once micro-batch sinks and readers of what they stored.

Each micro-batch is written to its own ``batch=<id>`` folder with overwrite,
so a batch replayed after a restart (Spark replays the last uncommitted batch
from its checkpoint) replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.sinks import child_names


def batch_writer(path: str):
    """foreachBatch function writing each batch to ``path/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored batches with their ``batch`` number; empty before the first is written.

    A batch that can't be read is an error, never an empty table.
    """
    if not child_names(spark, path):
        return spark.createDataFrame([], schema + ", batch int")
    return spark.read.parquet(path)


def trigger_options(available_now: bool) -> dict:
    """``availableNow`` processes everything present, then stops; else a 10 s cadence."""
    return {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
