"""Shipment versions, KPIs as they stood and unrecovered records against plain Python."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from dockyard.operators import history, upsert
from dockyard.operators.reports import kpi_summary
from dockyard.plans import history as jobs
from dockyard.plans.cleansing import bronze_of
from dockyard.sources import tables


def expected_versions(states):
    order = sorted(states, key=lambda r: (r.shipment_id, r.landed_at or dt.datetime.min, r.source_file or "", r.line_no or 0))
    found = []
    for shipment_id, own in groupby(order, lambda r: r.shipment_id):
        starts = [next(same) for _, same in groupby(own, lambda r: tuple(r[c] for c in history.STATE))]
        ends = [r.landed_at for r in starts[1:]] + [None]
        found += [(shipment_id, n, *(r[c] for c in history.STATE), r.landed_at, end)
                  for n, (r, end) in enumerate(zip(starts, ends), 1)]
    return sorted(found, key=repr)


def test_versions_equal_a_walk_through_all_states(spark, sf001):
    states = history.shipment_states(tables.trusted(spark, sf001), upsert.upsert_candidates(bronze_of(spark, sf001)))
    versions = jobs.shipment_history(spark, sf001)
    assert sorted(map(tuple, versions.collect()), key=repr) == expected_versions(states.collect())
    merged = upsert.merge_trusted(tables.trusted(spark, sf001), bronze_of(spark, sf001))
    columns = ["shipment_id", *history.STATE]
    last = versions.where("valid_to is null").select(*columns)
    assert last.exceptAll(merged.select(*columns)).count() == 0 == merged.select(*columns).exceptAll(last).count()


def test_a_hot_shipment_that_changes_and_changes_back(spark):
    """100,000 arrivals of one id over many hours, also with hours in which nothing changes."""
    start = dt.datetime(2026, 3, 1)
    rows = spark.range(100_000).select(
        F.lit("S0000001").alias("shipment_id"), F.lit(start.date()).alias("shipment_date"),
        F.lit(None).cast("date").alias("delivery_date"),
        F.when((F.col("id") / 7000).cast("int") % 2 == 0, "Pending").otherwise("In Transit").alias("status"),
        *[F.lit("x").alias(c) for c in ("status_reason", "origin", "destination", "carrier")],
        F.lit(1).cast("decimal(7,2)").alias("shipping_cost"),
        (F.lit(start) + F.make_interval(secs=F.col("id") * 3)).alias("landed_at"),
        F.lit("f").alias("source_file"), F.col("id").alias("line_no"))
    found = history.shipment_versions(rows).orderBy("version").collect()
    assert [r.version for r in found] == list(range(1, 16))
    assert [r.valid_from for r in found] == [start + dt.timedelta(seconds=21_000 * i) for i in range(15)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


def test_kpis_as_they_stood(spark, sf001):
    versions = jobs.shipment_history(spark, sf001)
    rows = jobs.monthly_kpis(versions).orderBy("year", "month").collect()
    months = [r.year * 12 + r.month for r in rows]
    assert months == list(range(months[0], months[-1] + 1)) and rows[-1].changed_later == 0
    for row in (rows[0], rows[len(rows) // 2], rows[-1]):
        cutoff = dt.datetime(row.year + row.month // 12, row.month % 12 + 1, 1)
        current = history.versions_at(versions, F.lit(cutoff))
        kpis = kpi_summary(current).first().asDict()
        assert {k: v for k, v in row.asDict().items() if k in kpis} == kpis
        assert row.changed_later == current.where("valid_to is not null").count()


def test_unrecovered_records(spark, sf001):
    found = jobs.unrecovered_records(spark, sf001)
    merged = {r[0] for r in upsert.merge_trusted(tables.trusted(spark, sf001), bronze_of(spark, sf001))
              .select("shipment_id").collect()}
    rows = found.collect()
    assert rows and not merged & {r.shipment_id for r in rows} and {r.quarantined for r in rows} == {True, False}
    assert found.select("source_file", "line_no").distinct().count() == len(rows)
