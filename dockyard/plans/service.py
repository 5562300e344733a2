"""Service jobs: deliveries against promised lead times, carriers against what was to be expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators import breaks, lanes
from dockyard.plans.sql_text import rate_sql
from dockyard.sources import tables

_DELIVERIES = """
WITH d AS (SELECT carrier, year(shipment_date)::INT AS year, month(shipment_date)::INT AS month,
                  delivery_date - shipment_date AS days,
                  (SELECT min(promised_days) FROM lane_promises p
                   WHERE p.origin = t.origin AND p.destination = t.destination) AS promised
           FROM trusted_shipments t
           WHERE status = 'Delivered' AND delivery_date IS NOT NULL AND shipment_date IS NOT NULL)
"""

SHIPMENT_SLA_BREACHES_SQL = _DELIVERIES + """
SELECT carrier, year, month, count(*) AS breaches, sum(days - promised)::BIGINT AS total_days_late,
       max(days - promised) AS max_days_late
FROM d WHERE days > promised GROUP BY ALL
"""

CARRIER_ON_TIME_SHARE_SQL = _DELIVERIES + f"""
SELECT carrier, year, month, count(*) AS deliveries, count(promised) AS promised_deliveries,
       count(*) FILTER (days <= promised) AS on_time_deliveries,
       {rate_sql("count(*) FILTER (days <= promised)", "count(promised)")} AS on_time_share
FROM d GROUP BY ALL
"""

CARRIER_FAILURES_VS_EXPECTED_SQL = """
WITH s AS (SELECT carrier, (status = 'Failed')::INT AS failed,
                  avg((status = 'Failed')::INT) OVER (PARTITION BY destination, date_trunc('month', shipment_date)) AS usual
           FROM trusted_shipments
           WHERE carrier IS NOT NULL AND destination IS NOT NULL AND shipment_date IS NOT NULL)
SELECT carrier, count(*) AS total_shipments, sum(failed)::BIGINT AS failed_shipments,
       sum(usual) AS expected_failures,
       CASE WHEN sum(usual) > 0 THEN sum(failed) / sum(usual) END AS failure_index
FROM s GROUP BY carrier
"""


def shipment_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries later than their lane's promise, by carrier and month."""
    return lanes.sla_breaches(tables.trusted(spark, data_dir), tables.lane_promises(spark, data_dir))


def carrier_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the promised deliveries that came in time, by carrier and month."""
    return lanes.on_time_share(tables.trusted(spark, data_dir), tables.lane_promises(spark, data_dir))


def carrier_failures_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's failures against those usual for what it served."""
    return lanes.failures_vs_expected(tables.trusted(spark, data_dir))


def failure_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's periods of steady failure rate, with the day on which each began."""
    return breaks.failure_trend_breaks(tables.trusted(spark, data_dir))
