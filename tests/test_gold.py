"""Star schema and marts on small trusted tables built here."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dockyard.operators import dimensions, marts
from dockyard.operators.cleanse import SILVER_COLUMNS

TRUSTED_SCHEMA = ("shipment_id string, shipment_date date, delivery_date date, status string, "
                  "status_reason string, origin string, destination string, carrier string, "
                  "shipping_cost decimal(7,2), created_at date, updated_at date")
DAY = dt.date(2026, 3, 10)


def trusted_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"shipment_id": f"S{i:07d}", "shipment_date": DAY, "delivery_date": DAY,
                "status": "Delivered", "status_reason": "Delivered to recipient",
                "origin": "Lantern Bay", "destination": "Monaco", "carrier": "Kestrel Parcel",
                "shipping_cost": Decimal("10.00")}
        base.update(r)
        base["created_at"] = base["shipment_date"]
        base["updated_at"] = base["delivery_date"]
        full.append(tuple(base[c] for c in SILVER_COLUMNS))
    return spark.createDataFrame(full, TRUSTED_SCHEMA)


def md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def build(trusted):
    return dimensions.build_gold(trusted)


def test_location_dimension_and_fan_out(spark):
    trusted = trusted_rows(spark, [
        {"origin": "Paris", "destination": "Monaco"},
        {"origin": "Paris, France", "destination": "Paris, USA"},
        {"origin": "Oslo,Norway", "destination": "Monaco"},
    ])
    gold = build(trusted)
    places = {r["location_key"]: (r["city"], r["country"]) for r in gold["dim_location"].collect()}
    assert places[md5("Monaco-")] == ("Monaco", "Monaco")
    assert places[md5("Oslo-Norway")] == ("Oslo", "Norway")
    fact = gold["fact_shipments"]
    counts = {r["shipment_id"]: r["count"] for r in fact.groupBy("shipment_id").count().collect()}
    assert counts["S0000000"] == 3
    assert counts["S0000001"] == 1 and counts["S0000002"] == 1
    oslo = fact.where("shipment_id = 'S0000002'").first()
    assert oslo["origin_key"] is None and oslo["destination_key"] == md5("Monaco-")


def test_null_carrier_has_a_row_but_no_key(spark):
    trusted = trusted_rows(spark, [{"carrier": None}, {"status": "Failed"}])
    gold = build(trusted)
    carriers = {r["carrier"]: r["carrier_key"] for r in gold["dim_carrier"].collect()}
    assert carriers[None] == md5("_dbt_utils_surrogate_key_null_")
    fact = {r["shipment_id"]: r for r in gold["fact_shipments"].collect()}
    assert fact["S0000000"]["carrier_key"] is None
    summary = marts.carrier_failure_summary(gold["fact_shipments"], gold["dim_status"],
                                            gold["dim_carrier"]).collect()
    assert [r["carrier"] for r in summary] == ["Kestrel Parcel"]
    assert summary[0]["total_shipments_by_carrier"] == 1


def test_calendar_attributes(spark):
    row = dimensions.dim_date(spark).where(F.col("full_date") == dt.date(2026, 1, 4)).first()
    assert row["date_key"] == 20260104 and row["day_of_week"] == 0 and row["day_name"] == "Sun"
    assert row["month_name"] == "Jan" and row["week_of_year"] == 1 and row["is_weekend"]
    assert dimensions.dim_date(spark).count() == 365


def test_out_of_calendar_shipment(spark):
    trusted = trusted_rows(spark, [{"shipment_date": dt.date(2027, 1, 1),
                                    "delivery_date": dt.date(2027, 1, 2)}])
    gold = build(trusted)
    fact = gold["fact_shipments"].first()
    assert fact["shipment_date_key"] is None and fact["delivery_date_key"] is None
    summary = marts.carrier_failure_summary(gold["fact_shipments"], gold["dim_status"],
                                            gold["dim_carrier"]).collect()
    monthly = marts.shipment_performance(gold["fact_shipments"], gold["dim_date"],
                                         gold["dim_status"], gold["dim_carrier"]).collect()
    assert len(summary) == 1 and monthly == []


def test_rate_rounding_and_no_failures(spark):
    rows = [{"status": "Failed", "carrier": "A"}] * 23 + [{"carrier": "A"}] * 137 + [{"carrier": "B"}]
    gold = build(trusted_rows(spark, rows))
    summary = {r["carrier"]: r for r in marts.carrier_failure_summary(
        gold["fact_shipments"], gold["dim_status"], gold["dim_carrier"]).collect()}
    assert summary["A"]["failure_rate_by_carrier"] == Decimal("14.38")
    assert summary["A"]["failed_shipping_cost_by_carrier"] == Decimal("230.00")
    assert summary["B"]["failed_shipments"] == 0
    assert summary["B"]["failure_rate_by_carrier"] == Decimal("0.00")
    assert summary["B"]["failed_shipping_cost_by_carrier"] is None


def test_fact_plan_has_no_nested_loop_join(spark, sf001):
    from dockyard.sources import tables
    fact = build(tables.trusted(spark, sf001))["fact_shipments"]
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert fact.count() >= tables.trusted(spark, sf001).count()


@pytest.mark.parametrize("table", ["dim_carrier", "dim_status", "dim_status_reason"])
def test_dimension_keys_unique(spark, sf001, table):
    from dockyard.sources import tables
    dim = build(tables.trusted(spark, sf001))[table]
    key = dim.columns[0]
    assert dim.count() == dim.select(key).distinct().count()
