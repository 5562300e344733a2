"""Cleansing jobs: landed feed to bronze, staging, silver and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import audit, cleanse
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.session import fresh_dir
from dockyard.sources import csv_files
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from dockyard.sources.sinks import write_parquet


def bronze_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedmod.bronze(tables.feed(spark, data_dir))


def run_cleansing(spark: SparkSession, feed_path: str, silver_path: str, quarantine_path: str,
                  rules: Rules = DEFAULT_RULES, bronze_path: str | None = None) -> dict[str, str]:
    """One cleansing run: landed lines in, silver and quarantine Parquet out.

    Bronze is parsed once and written (to ``bronze_path`` or next to silver),
    so both outputs read a stored table instead of re-parsing, and a lost
    executor only costs its own partitions. Earlier outputs are replaced.
    """
    return cleanse_bronze(spark, feedmod.bronze(spark.read.parquet(feed_path)), silver_path,
                          quarantine_path, rules, bronze_path)


def run_cleansing_from_csv(spark: SparkSession, csv_path: str, silver_path: str, quarantine_path: str,
                           rules: Rules = DEFAULT_RULES, bronze_path: str | None = None) -> dict[str, str]:
    """The same run for header CSV files under ``csv_path`` instead of a landing table."""
    return cleanse_bronze(spark, csv_files.bronze_from_csv(spark, csv_path), silver_path,
                          quarantine_path, rules, bronze_path)


def cleanse_bronze(spark: SparkSession, bronze: DataFrame, silver_path: str, quarantine_path: str,
                   rules: Rules = DEFAULT_RULES, bronze_path: str | None = None) -> dict[str, str]:
    """Stores bronze, then quarantine and silver computed from the stored bronze."""
    bronze_path = bronze_path or silver_path.rstrip("/") + "_bronze"
    write_parquet(bronze, bronze_path)
    stored = spark.read.parquet(bronze_path)
    write_parquet(cleanse.quarantine(stored, rules), quarantine_path)
    write_parquet(cleanse.silver(stored, rules), silver_path)
    return {"bronze": bronze_path, "silver": silver_path, "quarantine": quarantine_path}


def cleansing_run(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """``run_cleansing`` over a data folder into a fresh run folder."""
    out = fresh_dir(spark, "cleansing")
    return run_cleansing(spark, tables.table_path(data_dir, tables.FEED),
                         f"{out}/silver", f"{out}/quarantine", bronze_path=f"{out}/bronze")


def parse_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze records with the file, line and time each landed."""
    return bronze_of(spark, data_dir)


def import_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file brought, read by its own header.

    Records of accepted files are stored as bronze; refused files are stored as they came.
    """
    feed, out = tables.feed(spark, data_dir), fresh_dir(spark, "import")
    layouts = feedmod.file_layouts(feed)
    records, refused = feedmod.by_header(feed, layouts)
    write_parquet(refused, f"{out}/refused")
    bronze = spark.read.parquet(write_parquet(records, f"{out}/bronze"))
    brought = bronze.groupBy("source_file").agg(
        F.count("*").alias("records"), F.min("shipment_date").alias("first_shipment_date"),
        F.max("shipment_date").alias("last_shipment_date"), F.sum("shipping_cost").alias("total_cost"))
    return layouts.join(brought, "source_file", "left").select(
        "source_file", "layout", F.coalesce("records", F.lit(0)).alias("records"),
        "first_shipment_date", "last_shipment_date", "total_cost")


def malformed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data lines that are not nine-field records."""
    return feedmod.malformed_lines(tables.feed(spark, data_dir))


def quarantine_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine dataset, written as Parquet and read back."""
    path = fresh_dir(spark, "quarantine")
    write_parquet(cleanse.quarantine(bronze_of(spark, data_dir)), path)
    return spark.read.parquet(path)


def staging_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.staging(bronze_of(spark, data_dir))


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted silver table from one full cleansing run (quarantine written alongside)."""
    paths = cleansing_run(spark, data_dir)
    return spark.read.parquet(paths["silver"])


def cleansing_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value that cleansing changed, with the landed line its trusted record came from."""
    return audit.changed_values(bronze_of(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.layer_counts(bronze_of(spark, data_dir))


def quarantine_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.quarantine_with_reasons(bronze_of(spark, data_dir))


def rows_in_both_or_neither(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.both_or_neither(bronze_of(spark, data_dir))


def duplicate_id_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row, flagged when its normalised id occurs more than once."""
    from dockyard.operators.dedup import flag_repeated_keys
    prepared = cleanse.prepare(bronze_of(spark, data_dir))
    return flag_repeated_keys(prepared, cleanse.ID).select(
        "source_file", "line_no", F.col(cleanse.ID).alias("shipment_id"), "is_duplicate")


def surplus_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows after the first of their normalised id, with their rank and the first row."""
    from dockyard.operators.dedup import first_per_key, rank_within_key
    prepared = cleanse.prepare(bronze_of(spark, data_dir)).select(cleanse.ID, *cleanse.ORDER)
    ranked = rank_within_key(prepared, cleanse.ID, cleanse.ORDER, "rank")
    # First rows from a map-side-combined aggregation, not a second pass of the ranking.
    firsts = first_per_key(prepared, cleanse.ID, cleanse.ORDER, []).select(
        F.col(cleanse.ID).alias("_k"), F.col("source_file").alias("first_file"),
        F.col("line_no").alias("first_line"))
    surplus = ranked.where(F.col("rank") > 1)
    joined = surplus.join(firsts, F.col(cleanse.ID).eqNullSafe(F.col("_k")), "inner")
    return joined.select("source_file", "line_no", F.col(cleanse.ID).alias("shipment_id"),
                         "rank", "first_file", "first_line")


# DuckDB reference SQL over the same tables, each stating what its job returns.

# Bronze: distinct data lines split as CSV; only nine-field lines with closed quotes.
BRONZE_CTE_SQL = r"""
lines AS (SELECT DISTINCT source_file, line_no, landed_at, line FROM shipment_feed WHERE line_no > 1),
split AS (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*\z|"(?:[^"]|"")*"|[^,]*)', 1) AS f
          FROM lines),
shaped AS (SELECT *, len(f) = 9 AND NOT (f[len(f)][1] = '"'
                                          AND NOT regexp_full_match(f[len(f)], '"(?:[^"]|"")*"')) AS ok
           FROM split),
vals AS (SELECT source_file, line_no, landed_at,
                list_transform(f, lambda x: CASE WHEN x[1] = '"' THEN nullif(replace(x[2:-2], '""', '"'), '')
                                            ELSE nullif(x, '') END) AS v
         FROM shaped WHERE ok),
bronze AS (SELECT source_file, line_no, landed_at, v[1] AS shipment_id,
                  CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(v[2], '%Y-%m-%d') AS DATE) END AS shipment_date,
                  v[3] AS delivery_date, v[4] AS status, v[5] AS failure_reason, v[6] AS carrier,
                  TRY_CAST(v[7] AS DOUBLE) AS shipping_cost, v[8] AS origin, v[9] AS destination
           FROM vals),
normal AS (SELECT *,
             upper(CASE WHEN regexp_full_match(trim(shipment_id, ' '), '[+-]?[0-9]+')
                         AND TRY_CAST(trim(shipment_id, ' ') AS DECIMAL(38,0))
                             BETWEEN -2147483648 AND 2147483647
                        THEN 'S' || trim(shipment_id, ' ') ELSE trim(shipment_id, ' ') END) AS nid,
             upper(trim(status, ' ')) AS code
           FROM bronze)
"""

PARSE_LANDED_FEED_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT source_file, line_no, landed_at, shipment_id, shipment_date, delivery_date, status,
       failure_reason, carrier, shipping_cost, origin, destination FROM bronze
"""

MALFORMED_FEED_LINES_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT source_file, line_no, landed_at, line, CAST(len(f) AS INTEGER) AS field_count
FROM shaped WHERE NOT ok
"""

DUPLICATE_ID_FLAGS_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT source_file, line_no, nid AS shipment_id, count(*) OVER (PARTITION BY nid) > 1 AS is_duplicate
FROM normal
"""
