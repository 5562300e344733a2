"""Writers: Parquet outputs, atomically replaced tables and idempotent file loads.

Paths go through the Hadoop file system of the session, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_PART = "part"
#: Partition column of tables filled by ``load_files``: which load brought the rows.
LOAD = "load_no"


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output there."""
    df.write.mode("overwrite").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all its content at once; False when it already exists.

    The text goes to a file of another name, which is then renamed. A stop
    before the rename leaves nothing under ``path``.
    """
    fs, jpath = _fs(spark, path)
    _, draft = _fs(spark, f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.exists(jpath) and fs.rename(draft, jpath):
        return True
    fs.delete(draft, False)
    if fs.exists(jpath):
        return False
    raise OSError(f"can't create {path}")


def _read_marker(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    try:
        line = reader.readLine()
        while line is not None:
            if line:
                lines.append(line)
            line = reader.readLine()
        return lines
    finally:
        reader.close()


class TableStore:
    """Named tables under one root folder, each replaced whole and atomically.

    A replacement writes a new version folder, then publishes it by creating
    the next numbered commit marker; creation is exclusive, so readers see the
    old version or the new one, never a mix, and a run that stops before the
    marker leaves the table unchanged. A table may also start from an
    external Parquet path (version 0) without copying it.

    A table may instead be kept in parts (one folder per value of a part
    expression, such as a month). A version then lists its part folders, and
    ``replace_parts`` writes only the parts that change while the new version
    keeps pointing at the folders of all other parts. Reading a table of very many
    parts lists the folder of each; ``write_parts`` spares that when nobody reads it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[int]:
        return sorted(int(c) for c in child_names(self.spark, f"{self._table(name)}/{_COMMITS}")
                      if c.isdigit())

    def current_paths(self, name: str) -> list[str] | None:
        """The folders of the current version (one, or one per part); None before any commit."""
        commits = self._commits(name)
        if not commits:
            return None
        return _read_marker(self.spark, f"{self._table(name)}/{_COMMITS}/{commits[-1]:010d}")

    def current_path(self, name: str) -> str | None:
        paths = self.current_paths(name)
        return paths[0] if paths else None

    def exists(self, name: str) -> bool:
        return self.current_paths(name) is not None

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths(name)
        if paths is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(*paths)

    def part_folders(self, name: str) -> dict[str, str] | None:
        """Part value to folder, when the current version is kept in parts; else None."""
        paths = self.current_paths(name) or []
        parts = {}
        for path in paths:
            leaf = path.rstrip("/").rsplit("/", 1)[-1]
            if not leaf.startswith(_PART + "="):
                return None
            parts[leaf[len(_PART) + 1:]] = path
        return parts if paths else None

    def read_parts(self, name: str, values: list[str], like: DataFrame) -> DataFrame:
        """Rows of the named parts only (an empty frame shaped like ``like`` when none exist)."""
        folders = self.part_folders(name) or {}
        paths = [folders[v] for v in values if v in folders]
        if not paths:
            return like.limit(0)
        return self.spark.read.parquet(*paths)

    def replace_parts(self, name: str, rows: DataFrame, part: Column,
                      values: list[str] | None) -> DataFrame:
        """``write_parts``, and return the whole table re-read."""
        self.write_parts(name, rows, part, values)
        return self.read(name)

    def write_parts(self, name: str, rows: DataFrame, part: Column, values: list[str] | None) -> None:
        """Publish a version where the parts in ``values`` (all parts when None) hold ``rows``.

        ``part`` gives each row's part value (text, never NULL); every value
        of ``rows`` must be among ``values``. Only these parts are written;
        the folders of other parts are carried over into the new version.
        """
        commits = self._commits(name)
        version = (commits[-1] + 1) if commits else 0
        base = f"{self._table(name)}/v{version:010d}-{uuid.uuid4().hex}"
        (rows.withColumn(_PART, part).hint("rebalance", _PART)  # a few files for each part
         .write.partitionBy(_PART).parquet(base))
        written = [f"{base}/{c}" for c in sorted(child_names(self.spark, base)) if c.startswith(_PART + "=")]
        kept = []
        if values is not None:
            replaced = set(values)
            kept = [path for value, path in sorted((self.part_folders(name) or {}).items())
                    if value not in replaced]
        self.publish_paths(name, kept + written)

    def publish(self, name: str, path: str) -> int:
        """Make an existing Parquet folder the current version; returns the version."""
        return self.publish_paths(name, [path])

    def publish_paths(self, name: str, paths: list[str]) -> int:
        """Make the listed Parquet folders, together, the current version."""
        commits = self._commits(name)
        version = (commits[-1] + 1) if commits else 0
        marker = f"{self._table(name)}/{_COMMITS}/{version:010d}"
        if not _create_marker(self.spark, marker, "\n".join(paths)):
            raise RuntimeError(f"concurrent commit on table {name}")
        return version

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new whole content of ``name`` and return it re-read."""
        commits = self._commits(name)
        version = (commits[-1] + 1) if commits else 0
        path = f"{self._table(name)}/v{version:010d}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.publish(name, path)
        return self.spark.read.parquet(path)

    def ensure(self, name: str, initial_path: str) -> None:
        """Start ``name`` from an existing Parquet path when it has no version yet."""
        if not self.exists(name):
            self.publish(name, initial_path)


def load_files(spark: SparkSession, source: str, table: str) -> tuple[int, int]:
    """Append the Parquet files under ``source`` to the catalog table ``table``, once each.

    The table is made on the first load, beside ``<table>_files``, which lists the files
    loaded. A load fills one partition (``load_no``) and then lists its files, in one file of
    its own. A load stopped in between has its partition replaced by the next one, so nothing is
    loaded twice. Returns (rows loaded now, rows in the table afterwards). Two loads
    of one table must not run at the same time.
    """
    rows = spark.read.parquet(source)
    manifest = f"{table}_files"
    if not spark.catalog.tableExists(table):
        rows.limit(0).withColumn(LOAD, F.lit(0)).write.partitionBy(LOAD).saveAsTable(table)
    if not spark.catalog.tableExists(manifest):
        spark.createDataFrame([], f"file_path string, rows long, {LOAD} int").write.saveAsTable(manifest)
    done = spark.table(manifest)
    load_no = (done.agg(F.max(LOAD)).first()[0] or 0) + 1
    new = rows.withColumn("_file", F.col("_metadata.file_path")).join(
        done.select(F.col("file_path").alias("_file")), "_file", "left_anti")
    columns = [c for c in spark.table(table).columns if c != LOAD]
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({LOAD} = {load_no}) SELECT * FROM {{new}}",
              new=new.select(*[F.col(f"`{c}`") for c in columns]))
    (new.groupBy("_file").agg(F.count("*"), F.lit(load_no)).coalesce(1)
     .write.mode("append").insertInto(manifest))
    loaded = spark.table(manifest).where(F.col(LOAD) == load_no).agg(F.sum("rows")).first()[0]
    return loaded or 0, spark.table(table).count()
