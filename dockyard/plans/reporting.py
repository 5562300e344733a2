"""Report jobs over the trusted shipment table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators import cube, reports
from dockyard.plans.sql_text import money_mean_sql, money_rate_sql, rate_sql
from dockyard.sources import tables


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(tables.trusted(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery figures by month, carrier and destination, with every subtotal."""
    return cube.dashboard_cube(tables.trusted(spark, data_dir))


def failures_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failures_by_reason(tables.trusted(spark, data_dir))


def worst_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_carriers(tables.trusted(spark, data_dir), 3)


def failures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failures_by_month(tables.trusted(spark, data_dir))


def failures_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failures_by_week(tables.trusted(spark, data_dir))


def failures_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failures_by_weekday(tables.trusted(spark, data_dir))


def weekend_vs_weekday_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday_failures(tables.trusted(spark, data_dir))


def failure_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_reason_trend(tables.trusted(spark, data_dir))


def shipment_performance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shipment_performance_by_year(tables.trusted(spark, data_dir))


def failure_cost_share_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_cost_share_by_carrier(tables.trusted(spark, data_dir))


def delivery_lead_time_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_lead_time_by_carrier(tables.trusted(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_scorecard(tables.trusted(spark, data_dir))


def lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lead_time_quantiles(tables.trusted(spark, data_dir))


def failure_rate_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_rate_by_lane(tables.trusted(spark, data_dir), 30)


def failure_rate_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_rate_by_origin(tables.trusted(spark, data_dir))


def carrier_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_monthly_rank(tables.trusted(spark, data_dir))


def cumulative_failures_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_failures_by_carrier(tables.trusted(spark, data_dir))


def rolling_7day_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_7day_failure_rate(tables.trusted(spark, data_dir), 7)


def cost_band_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_band_failure_rates(tables.trusted(spark, data_dir), 25)


def carrier_destination_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_destination_pools(tables.trusted(spark, data_dir))


def out_of_calendar_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.out_of_calendar_shipments(tables.trusted(spark, data_dir))


def failure_reason_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_reason_categories(tables.trusted(spark, data_dir))


# DuckDB reference SQL over the same tables, each stating what its job returns.

_FAILED = "status = 'Failed'"
_DELIVERED = "status = 'Delivered'"
_RATE = rate_sql("failed_shipments", "total_shipments")

KPI_SUMMARY_SQL = f"""
SELECT total_shipments, failed_shipments, delivered_shipments,
       {_RATE} AS failure_rate, failure_cost
FROM (SELECT count(*) AS total_shipments,
             count(*) FILTER (WHERE {_FAILED}) AS failed_shipments,
             count(*) FILTER (WHERE {_DELIVERED}) AS delivered_shipments,
             sum(shipping_cost) FILTER (WHERE {_FAILED}) AS failure_cost
      FROM trusted_shipments)
"""

FAILURES_BY_REASON_SQL = f"""
WITH f AS (SELECT * FROM trusted_shipments WHERE {_FAILED}),
     g AS (SELECT status_reason, count(*) AS failed_shipments, sum(shipping_cost) AS failed_cost
           FROM f GROUP BY status_reason)
SELECT status_reason, failed_shipments, failed_cost,
       {rate_sql("failed_shipments", "(SELECT count(*) FROM f)")} AS share_of_failures
FROM g
"""

WORST_CARRIERS_SQL = f"""
WITH g AS (SELECT carrier, count(*) AS total_shipments,
                  count(*) FILTER (WHERE {_FAILED}) AS failed_shipments
           FROM trusted_shipments WHERE carrier IS NOT NULL GROUP BY carrier),
     r AS (SELECT *, {_RATE} AS failure_rate FROM g)
SELECT CAST(row_number() OVER (ORDER BY failure_rate DESC, carrier) AS INTEGER) AS rank,
       carrier, total_shipments, failed_shipments, failure_rate
FROM r ORDER BY failure_rate DESC, carrier LIMIT 3
"""


def _rates_by(keys: str, where: str = "shipment_date IS NOT NULL", group: str | None = None) -> str:
    return f"""
SELECT {keys}, total_shipments, failed_shipments, {_RATE} AS failure_rate
FROM (SELECT {keys}, count(*) AS total_shipments, count(*) FILTER (WHERE {_FAILED}) AS failed_shipments
      FROM (SELECT *, {group or keys} FROM trusted_shipments WHERE {where}) GROUP BY {keys})
"""


FAILURES_BY_MONTH_SQL = _rates_by(
    "year, month", group="CAST(year(shipment_date) AS INTEGER) AS year, "
    "CAST(month(shipment_date) AS INTEGER) AS month")
FAILURES_BY_WEEK_SQL = _rates_by(
    "iso_year, iso_week", group="CAST(isoyear(shipment_date) AS INTEGER) AS iso_year, "
    "CAST(weekofyear(shipment_date) AS INTEGER) AS iso_week")
FAILURES_BY_WEEKDAY_SQL = _rates_by(
    "day_of_week, day_name", group="CAST(dayofweek(shipment_date) AS INTEGER) AS day_of_week, "
    "strftime(shipment_date, '%a') AS day_name")
WEEKEND_VS_WEEKDAY_FAILURES_SQL = _rates_by(
    "is_weekend", group="dayofweek(shipment_date) IN (0, 6) AS is_weekend")

FAILURE_REASON_TREND_SQL = f"""
WITH f AS (SELECT status_reason, CAST(month(shipment_date) AS INTEGER) AS month
           FROM trusted_shipments
           WHERE {_FAILED} AND year(shipment_date) = 2026 AND status_reason IS NOT NULL),
     grid AS (SELECT r.status_reason, CAST(m.month AS INTEGER) AS month
              FROM (SELECT DISTINCT status_reason FROM f) r, range(1, 13) m(month)),
     c AS (SELECT status_reason, month, count(*) AS n FROM f GROUP BY ALL),
     filled AS (SELECT g.status_reason, g.month, coalesce(c.n, 0) AS failures
                FROM grid g LEFT JOIN c USING (status_reason, month))
SELECT status_reason, month, failures,
       lag(failures) OVER (PARTITION BY status_reason ORDER BY month) AS previous_failures,
       failures - lag(failures) OVER (PARTITION BY status_reason ORDER BY month) AS change
FROM filled
"""

SHIPMENT_PERFORMANCE_BY_YEAR_SQL = f"""
SELECT CAST(year(shipment_date) AS INTEGER) AS year, CAST(month(shipment_date) AS INTEGER) AS month,
       carrier, count(*) AS total_shipments,
       count(*) FILTER (WHERE {_FAILED}) AS failed_shipments,
       count(*) FILTER (WHERE {_DELIVERED}) AS delivered_shipments,
       sum(shipping_cost) FILTER (WHERE {_FAILED}) AS failed_shipping_cost,
       sum(shipping_cost) FILTER (WHERE {_DELIVERED}) AS successful_shipping_cost
FROM trusted_shipments WHERE shipment_date IS NOT NULL AND carrier IS NOT NULL
GROUP BY ALL
"""

FAILURE_COST_SHARE_BY_CARRIER_SQL = f"""
WITH f AS (SELECT carrier, shipping_cost FROM trusted_shipments
           WHERE {_FAILED} AND carrier IS NOT NULL AND shipping_cost IS NOT NULL),
     g AS (SELECT carrier, sum(shipping_cost) AS failed_cost FROM f GROUP BY carrier)
SELECT carrier, failed_cost,
       {money_rate_sql("failed_cost", "(SELECT sum(shipping_cost) FROM f)")} AS cost_share
FROM g
"""

DELIVERY_LEAD_TIME_BY_CARRIER_SQL = """
SELECT carrier, count(*) AS deliveries, CAST(min(d) AS INTEGER) AS min_days,
       CAST(max(d) AS INTEGER) AS max_days, avg(d) AS avg_days
FROM (SELECT carrier, delivery_date - shipment_date AS d FROM trusted_shipments
      WHERE status = 'Delivered' AND shipment_date IS NOT NULL AND delivery_date IS NOT NULL)
GROUP BY carrier
"""

CARRIER_SCORECARD_SQL = f"""
SELECT carrier, year, month, total_shipments, failed_shipments, {_RATE} AS failure_rate,
       delivered_shipments, avg_lead_days, total_cost, cost_per_shipment
FROM (SELECT carrier, year(shipment_date) AS year, month(shipment_date) AS month,
             count(*) AS total_shipments, count(*) FILTER (WHERE {_FAILED}) AS failed_shipments,
             count(*) FILTER (WHERE {_DELIVERED}) AS delivered_shipments,
             avg(CASE WHEN {_DELIVERED} AND delivery_date IS NOT NULL
                      THEN delivery_date - shipment_date END) AS avg_lead_days,
             sum(shipping_cost) AS total_cost,
             {money_mean_sql("sum(shipping_cost)", "count(shipping_cost)")} AS cost_per_shipment
      FROM trusted_shipments WHERE shipment_date IS NOT NULL
      GROUP BY carrier, year(shipment_date), month(shipment_date))
"""

FAILURE_RATE_BY_LANE_SQL = _rates_by(
    "origin, destination", where="origin IS NOT NULL AND destination IS NOT NULL",
    group="origin AS o2") + " WHERE total_shipments >= 30"

FAILURE_RATE_BY_ORIGIN_SQL = f"""
SELECT origin, total_shipments, failed_shipments, {_RATE} AS failure_rate, failed_cost
FROM (SELECT origin, count(*) AS total_shipments, count(*) FILTER (WHERE {_FAILED}) AS failed_shipments,
             sum(shipping_cost) FILTER (WHERE {_FAILED}) AS failed_cost
      FROM trusted_shipments GROUP BY origin)
"""

CARRIER_MONTHLY_RANK_SQL = f"""
WITH r AS ({_rates_by("year, month, carrier", where="carrier IS NOT NULL AND shipment_date IS NOT NULL",
                      group="CAST(year(shipment_date) AS INTEGER) AS year, CAST(month(shipment_date) AS INTEGER) AS month")})
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY failure_rate DESC) AS INTEGER) AS rank_in_month
FROM r
"""

CUMULATIVE_FAILURES_BY_CARRIER_SQL = f"""
WITH m AS (SELECT carrier, CAST(year(shipment_date) AS INTEGER) AS year,
                  CAST(month(shipment_date) AS INTEGER) AS month, count(*) AS n,
                  count(*) FILTER (WHERE {_FAILED}) AS month_failed
           FROM trusted_shipments WHERE carrier IS NOT NULL AND shipment_date IS NOT NULL GROUP BY ALL)
SELECT carrier, year, month, month_failed,
       CAST(sum(n) OVER w AS BIGINT) AS cumulative_shipments,
       CAST(sum(month_failed) OVER w AS BIGINT) AS cumulative_failed
FROM m WINDOW w AS (PARTITION BY carrier ORDER BY year, month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_7DAY_FAILURE_RATE_SQL = f"""
WITH d AS (SELECT shipment_date, count(*) AS day_shipments,
                  count(*) FILTER (WHERE {_FAILED}) AS day_failed
           FROM trusted_shipments WHERE shipment_date IS NOT NULL GROUP BY shipment_date),
     w AS (SELECT a.shipment_date, a.day_shipments, sum(b.day_shipments) AS window_shipments,
                  sum(b.day_failed) AS window_failed
           FROM d a JOIN d b ON b.shipment_date BETWEEN a.shipment_date - 6 AND a.shipment_date
           GROUP BY a.shipment_date, a.day_shipments)
SELECT shipment_date, day_shipments, CAST(window_shipments AS BIGINT) AS window_shipments,
       CAST(window_failed AS BIGINT) AS window_failed,
       {rate_sql("window_failed", "window_shipments")} AS window_rate
FROM w
"""

COST_BAND_FAILURE_RATES_SQL = _rates_by(
    "band_start", where="shipping_cost IS NOT NULL",
    group="CAST(floor(shipping_cost / 25) * 25 AS DECIMAL(7,2)) AS band_start")

CARRIER_DESTINATION_POOLS_SQL = f"""
WITH p AS (SELECT carrier, destination, count(*) AS shipments FROM trusted_shipments
           WHERE carrier IS NOT NULL AND destination IS NOT NULL GROUP BY ALL)
SELECT carrier, destination, shipments,
       {rate_sql("shipments", "sum(shipments) OVER (PARTITION BY carrier)")} AS share,
       CAST(row_number() OVER (PARTITION BY carrier ORDER BY shipments DESC, destination) AS INTEGER)
         AS rank_in_carrier
FROM p
"""

OUT_OF_CALENDAR_SHIPMENTS_SQL = """
SELECT CAST(year(shipment_date) AS INTEGER) AS year, carrier, count(*) AS shipments,
       sum(shipping_cost) AS cost
FROM trusted_shipments
WHERE shipment_date IS NULL OR shipment_date < DATE '2026-01-01' OR shipment_date > DATE '2026-12-31'
GROUP BY ALL
"""

FAILURE_REASON_CATEGORIES_SQL = f"""
SELECT category, count(*) AS failed_shipments,
       count(*) FILTER (WHERE with_note) AS with_note
FROM (SELECT trim(split_part(status_reason, ' - ', 1), ' ') AS category,
             coalesce(strpos(status_reason, ' - ') > 0
                      AND length(status_reason) > strpos(status_reason, ' - ') + 2, false) AS with_note
      FROM trusted_shipments WHERE {_FAILED})
GROUP BY category
"""

DASHBOARD_CUBE_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', shipment_date)::DATE AS month_start,
                  status = 'Failed' AS failed, status = 'Delivered' AS delivered FROM trusted_shipments)
SELECT grouping(month_start) = 1 AS all_months, month_start, grouping(carrier) = 1 AS all_carriers, carrier,
       grouping(destination) = 1 AS all_destinations, destination, count(*) AS total_shipments,
       count(*) FILTER (failed) AS failed_shipments, count(*) FILTER (delivered) AS delivered_shipments,
       {rate_sql("count(*) FILTER (failed)", "count(*)")} AS failure_rate,
       sum(shipping_cost) FILTER (failed) AS failed_cost,
       quantile_disc(delivery_date - shipment_date, 0.5) FILTER (delivered) AS median_lead_days
FROM t GROUP BY CUBE (month_start, carrier, destination)
"""
