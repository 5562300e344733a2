"""A catalog of tables: columns, types, rows, missing and distinct values.

All columns of a table are counted in one pass. Each row becomes one cell for each column,
and equal cells are counted before they are sent on, so a value that fills a column costs one
row for each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column of ``frames``, in their order of columns.

    Distinct values are counted exactly, without null. A table without rows has zeros.
    """
    spark = next(iter(frames.values())).sparkSession
    columns = spark.createDataFrame(
        [(table, name, i, kind) for table, df in frames.items() for i, (name, kind) in enumerate(df.dtypes, 1)],
        "table_name string, column_name string, position int, data_type string")
    cells = reduce(DataFrame.unionByName, [df.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"`{name}`").cast("string").alias("value"))
        for i, name in enumerate(df.columns, 1)])).alias("cell")).select("table_name", "cell.*")
        for table, df in frames.items()])
    values = cells.groupBy("table_name", "position", "value").agg(F.count("*").alias("n"))
    counts = values.groupBy("table_name", "position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values"))
    found = columns.join(counts, ["table_name", "position"], "left")
    return found.select("table_name", "column_name", "position", "data_type", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "missing", "distinct_values")])
