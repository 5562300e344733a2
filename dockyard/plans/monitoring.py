"""Monitoring and profiling jobs over the landing feed and the manifest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators import cleanse, linkage, monitoring, places, profiling
from dockyard.plans.cleansing import BRONZE_CTE_SQL, bronze_of
from dockyard.plans.sql_text import rate_sql
from dockyard.session import fresh_dir
from dockyard.sources import tables


def append_daily_figures(daily: DataFrame, table_dir: str) -> DataFrame:
    """Append one run's daily figures, stamped with the run time, to a monitoring table."""
    run_at = dt.datetime.now(dt.timezone.utc)
    daily.withColumn("recorded_at", F.lit(run_at)).write.mode("append").parquet(table_dir)
    return daily.sparkSession.read.parquet(table_dir).where(
        F.col("recorded_at") == F.lit(run_at)).drop("recorded_at")


def quarantine_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = monitoring.quarantine_volume_daily(bronze_of(spark, data_dir))
    return append_daily_figures(daily, fresh_dir(spark, "quarantine_volume"))


def quarantine_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = monitoring.quarantine_volume_daily(bronze_of(spark, data_dir))
    return monitoring.quarantine_spike_alerts(daily)


def silver_yield_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.silver_yield_by_file(bronze_of(spark, data_dir))


def file_manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.file_manifest_reconciliation(
        tables.manifest(spark, data_dir), tables.feed(spark, data_dir))


def pending_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.pending_file_loads(tables.manifest(spark, data_dir), tables.feed(spark, data_dir))


def defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.defect_profile(bronze_of(spark, data_dir))


def recurring_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.recurring_defects(bronze_of(spark, data_dir))


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.status_spellings(bronze_of(spark, data_dir))


def text_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_value_variants(bronze_of(spark, data_dir))


def delivery_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.delivery_date_formats(bronze_of(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_arrivals(bronze_of(spark, data_dir))


def approx_distinct_ids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_ids_daily(bronze_of(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.status_transitions(bronze_of(spark, data_dir))


def open_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = bronze_of(spark, data_dir)
    return profiling.open_snapshot_conflicts(bronze, cleanse.staging(bronze))


def open_shipment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.open_shipment_aging(tables.trusted(spark, data_dir), bronze_of(spark, data_dir))


def record_linkage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.record_linkage_components(bronze_of(spark, data_dir))


# DuckDB reference SQL over the same tables, each stating what its job returns.

_DEFECT_NAMES = ["id_missing", "id_repaired", "id_invalid", "date_sentinel", "date_non_iso",
                 "status_not_upper", "status_unknown", "padded_text", "cost_missing"]

STATUS_SPELLINGS_SQL = f"""WITH {BRONZE_CTE_SQL},
s AS (SELECT status, count(*) AS rows FROM bronze GROUP BY status)
SELECT status, rows,
       CASE upper(status) WHEN 'FAILED' THEN 'Failed' WHEN 'DELIVERED' THEN 'Delivered'
            WHEN 'PENDING' THEN 'Pending' WHEN 'CANCELLED' THEN 'Cancelled'
            WHEN 'RETURNED' THEN 'Returned' WHEN 'IN_TRANSIT' THEN 'In Transit' ELSE status END AS label,
       coalesce(upper(status) IN ('FAILED', 'DELIVERED', 'PENDING', 'CANCELLED', 'RETURNED', 'IN_TRANSIT')
                OR status IN ('Failed', 'Delivered', 'Pending', 'Cancelled', 'Returned', 'In Transit'),
                false) AS kept
FROM s
"""

TEXT_VALUE_VARIANTS_SQL = f"""WITH {BRONZE_CTE_SQL},
v AS (SELECT 'carrier' AS field, carrier AS raw FROM bronze
      UNION ALL SELECT 'origin', origin FROM bronze UNION ALL SELECT 'destination', destination FROM bronze)
SELECT field, regexp_replace(lower(trim(raw, ' ')), ',\\s*', ', ', 'g') AS canonical,
       count(DISTINCT raw) AS variants, count(*) AS rows
FROM v WHERE raw IS NOT NULL GROUP BY ALL HAVING count(DISTINCT raw) > 1
"""

DELIVERY_DATE_FORMATS_SQL = f"""WITH {BRONZE_CTE_SQL},
s AS (SELECT trim(carrier, ' ') AS carrier, delivery_date AS t,
        CASE WHEN delivery_date IS NULL THEN 'null'
             WHEN delivery_date IN ('NULL', 'UNKNOWN', '') THEN 'sentinel'
             WHEN regexp_full_match(delivery_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso'
             WHEN regexp_full_match(delivery_date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN 'iso_slash'
             WHEN regexp_full_match(delivery_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'slash'
             WHEN regexp_full_match(delivery_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'dash'
             ELSE 'other' END AS shape
      FROM bronze)
SELECT carrier, shape, count(*) AS rows,
       count(*) FILTER (WHERE shape IN ('slash', 'dash')
                        AND TRY_CAST(t[1:2] AS INTEGER) <= 12 AND TRY_CAST(t[4:5] AS INTEGER) <= 12
                        AND t[1:2] <> t[4:5]) AS ambiguous
FROM s GROUP BY carrier, shape
"""

LATE_ARRIVALS_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT source_file, line_no, nid AS shipment_id, shipment_date, landed_at,
       CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - shipment_date AS INTEGER) AS days_late
FROM normal
WHERE shipment_date IS NOT NULL
  AND epoch(landed_at) > epoch(CAST(shipment_date AS TIMESTAMP)) + 7 * 86400
"""

STATUS_TRANSITIONS_SQL = f"""WITH {BRONZE_CTE_SQL},
r AS (SELECT nid, code,
             row_number() OVER (PARTITION BY nid ORDER BY landed_at, source_file, line_no) AS a,
             row_number() OVER (PARTITION BY nid ORDER BY landed_at DESC, source_file DESC,
                                line_no DESC) AS b
      FROM normal WHERE nid IS NOT NULL AND code IS NOT NULL),
p AS (SELECT max(code) FILTER (WHERE a = 1) AS first_status, max(code) FILTER (WHERE b = 1) AS last_status
      FROM r GROUP BY nid)
SELECT first_status, last_status, count(*) AS shipments, first_status <> last_status AS changed
FROM p GROUP BY first_status, last_status
"""

OPEN_SHIPMENT_AGING_SQL = f"""WITH {BRONZE_CTE_SQL},
closed AS (SELECT DISTINCT nid FROM normal
           WHERE code IN ('DELIVERED', 'FAILED', 'RETURNED', 'CANCELLED') AND nid IS NOT NULL),
o AS (SELECT status, DATE '2026-12-31' - shipment_date AS age FROM trusted_shipments t
      WHERE status IN ('Pending', 'In Transit') AND shipment_date IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM closed c WHERE c.nid = t.shipment_id))
SELECT status, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
                    ELSE '91+' END AS age_bucket, count(*) AS shipments
FROM o GROUP BY ALL
"""

_FILE_STATS_SQL = """
fstats AS (SELECT source_file, count(*) AS data_lines, count(*) FILTER (WHERE ok) AS records,
                  count(*) FILTER (WHERE NOT ok) AS malformed_lines
           FROM shaped GROUP BY source_file),
flanded AS (SELECT source_file, max(landed_at) AS last_landed_at FROM shipment_feed GROUP BY source_file)
"""

FILE_MANIFEST_RECONCILIATION_SQL = f"""WITH {BRONZE_CTE_SQL}, {_FILE_STATS_SQL},
j AS (SELECT coalesce(m.source_file, l.source_file) AS source_file, m.declared_rows,
             coalesce(s.data_lines, 0) AS arrived_lines, coalesce(s.malformed_lines, 0) AS malformed_lines,
             m.source_file IS NOT NULL AS in_manifest, l.source_file IS NOT NULL AS in_feed
      FROM landed_files m FULL JOIN flanded l ON m.source_file = l.source_file
      LEFT JOIN fstats s ON s.source_file = coalesce(m.source_file, l.source_file)),
i AS (SELECT *, CASE WHEN NOT in_feed THEN 'unlisted_data'
                     WHEN NOT in_manifest OR declared_rows IS NULL THEN 'undeclared'
                     WHEN declared_rows > arrived_lines THEN 'missing_lines'
                     WHEN declared_rows < arrived_lines THEN 'extra_lines' END AS issue FROM j)
SELECT source_file, declared_rows, arrived_lines, malformed_lines, issue FROM i WHERE issue IS NOT NULL
"""

PENDING_FILE_LOADS_SQL = f"""WITH {BRONZE_CTE_SQL}, {_FILE_STATS_SQL}
SELECT coalesce(m.source_file, l.source_file) AS source_file,
       coalesce(m.arrived_at, l.last_landed_at) AS arrived_at,
       coalesce(s.data_lines, 0) AS data_lines, coalesce(s.records, 0) AS records
FROM landed_files m FULL JOIN flanded l ON m.source_file = l.source_file
LEFT JOIN fstats s ON s.source_file = coalesce(m.source_file, l.source_file)
WHERE m.loaded_at IS NULL
"""


def misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in the feed that are probably misspelt, with the spelling meant."""
    return places.misspelt_places(places.place_counts(bronze_of(spark, data_dir)))
