"""Reading the corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share and read it back.

    Later steps then read finished files: they repeat none of the work, and a
    lost executor costs only its running tasks.
    """
    path = os.path.join(fresh_dir(df.sparkSession, purpose), "table.parquet")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped_file(spark: SparkSession, data: bytes, purpose: str) -> str:
    """The name under which ``SparkFiles.get`` finds ``data`` as a file, one on each machine."""
    name = f"{purpose}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, purpose), name)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def most_frequent(counts: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``counts``, those with the largest ``n``.

    Rows of about equal ``n`` (within five per cent) are taken or left together, so a row left out
    has at most about one part in ``size`` of the sum of all ``n``. Unlike a sorted
    limit, this sends no candidates of each partition to one place: only the number
    of rows of each class, at most 1,009 numbers, goes to the driver.
    ``counts`` is read twice and should be stored. ``n`` is 1 or more.
    """
    grade = F.floor(F.log2("n") * 16)
    taken, least = 0, None
    for row in sorted(counts.groupBy(grade.alias("grade")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        taken += row.rows
        if taken > size:
            break
        least = row.grade
    return counts.where(F.lit(False) if least is None else grade >= least)
