"""Gold parts and stored marts after loads, against full rebuilds."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from dockyard.operators import dimensions, marts, mart_sums
from dockyard.plans import refresh
from dockyard.plans.cleansing import bronze_of
from dockyard.plans.maintenance import TRUSTED
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore
from tests.conftest import csv_record, feed_frame


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def equals_rebuild(store) -> bool:
    gold = dimensions.build_gold(store.read(TRUSTED))
    summary = marts.carrier_failure_summary(gold["fact_shipments"], gold["dim_status"], gold["dim_carrier"])
    performance = marts.shipment_performance(gold["fact_shipments"], gold["dim_date"], gold["dim_status"], gold["dim_carrier"])
    return (same(store.read(refresh.FACT).select(*dimensions.FACT_COLUMNS), gold["fact_shipments"])
            and same(mart_sums.failure_summary_of(store.read("carrier_failure_summary")), summary)
            and same(mart_sums.performance_of(store.read("shipment_performance")), performance))


@pytest.fixture
def store(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.ensure(TRUSTED, tables.table_path(sf0001, tables.TRUSTED))
    refresh.build_gold_parts(store)
    return store


def test_only_changed_parts_are_rewritten(spark, store):
    """A shipment that moves to another month, one that only changes, one that is new."""
    old = {r.shipment_id: r for r in store.read(TRUSTED).where("month(shipment_date) = 3").limit(2).collect()}
    moved, other = sorted(old)
    before = store.part_folders(refresh.FACT)
    lines = [csv_record(moved, "2026-05-02", "2026-05-04", "FAILED", "Parcel missing", "New Carrier"),
             csv_record(other, "2026-03-05", "2026-03-09", "FAILED", "Parcel missing", cost=None),
             csv_record("S7654321", "2026-07-01", None, "PENDING")]
    bronze = feedmod.bronze(feed_frame(spark, lines))
    refresh.refresh_gold_parts(store, bronze)
    after = store.part_folders(refresh.FACT)
    blocks = {"2026-03-" + moved[:-4], "2026-05-" + moved[:-4], "2026-03-" + other[:-4], "2026-07-S765"}
    assert {p for p in before.keys() | after.keys() if before.get(p) != after.get(p)} <= blocks
    assert after["2026-07-S765"] and equals_rebuild(store)
    assert refresh.refresh_gold_parts(store, bronze).count() == 0
    assert store.part_folders(refresh.FACT) == after


def test_new_spelling_changes_shipments_that_were_not_sent_again(spark, store):
    """A bare city matches every place of that name, so one new place multiplies old fact rows."""
    bare = store.read(TRUSTED).where("origin not like '%,%'").first().origin
    bronze = feedmod.bronze(feed_frame(spark, [
        csv_record("S7654321", "2026-07-01", None, "PENDING", origin=f"{bare}, Newland")]))
    assert refresh.refresh_gold_parts(store, bronze).count() > 1
    assert equals_rebuild(store)


def test_whole_feed_equals_a_rebuild(spark, sf001, store):
    refresh.refresh_gold_parts(store, bronze_of(spark, sf001))
    assert equals_rebuild(store)


def test_reports_of_a_load(spark, sf0001):
    parts = refresh.refresh_changed_fact_parts(spark, sf0001).collect()
    assert len({(r.year, r.month, r.id_block) for r in parts}) == len(parts)
    assert all(r.changed or r.rows_before == r.rows_after for r in parts)
    figures = refresh.restate_marts_after_load(spark, sf0001).collect()
    assert sum(r.total_after for r in figures) > sum(r.total_before for r in figures) > 0


def test_written_parts_are_counted_without_reading_them(spark, sf0001, monkeypatch):
    read, stores, versions = TableStore.read, [], []

    def noted(self, name):
        if name == refresh.FACT:
            stores.append(self)
            versions.append(len(self._commits(name)))
        return read(self, name)
    monkeypatch.setattr(TableStore, "read", noted)
    parts = refresh.refresh_changed_fact_parts(spark, sf0001)
    got = {(r.year, r.month, r.id_block): r.rows_after for r in parts.where("rows_after > 0").collect()}
    assert versions == [1, 1]
    stored = read(stores[0], refresh.FACT).groupBy(
        F.year("shipment_date"), F.month("shipment_date"), refresh.id_block(F.col("shipment_id"))).count()
    assert got == {tuple(r)[:3]: r[3] for r in stored.collect()}
