"""Trusted-table upsert and the incremental gold refresh."""

from __future__ import annotations

import tempfile


from dockyard.operators import dimensions, upsert
from dockyard.plans.gold import build_gold_tables
from dockyard.plans.maintenance import TRUSTED, merge_checked, refresh_gold, upsert_trusted
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_rules_and_rerun(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.ensure(TRUSTED, tables.table_path(sf001, tables.TRUSTED))
    before = store.read(TRUSTED)
    bronze = feedmod.bronze(tables.feed(spark, sf001)).cache()
    merged = upsert_trusted(store, bronze)
    assert merged.count() == merged.select("shipment_id").distinct().count()
    winners = upsert.latest_per_id(upsert.upsert_candidates(bronze))
    untouched = before.join(winners.select("shipment_id"), "shipment_id", "left_anti")
    assert merged.count() == untouched.count() + winners.count()
    assert before.join(merged, "shipment_id", "left_anti").count() == 0
    again = upsert_trusted(store, bronze)
    assert same(again, merged)


def test_latest_arrival_wins(spark):
    from tests.conftest import csv_record, feed_frame
    lines = [csv_record("S0000001", "2026-03-01", None, "PENDING"),
             csv_record("s0000001", "2026-03-01", "2026-03-04", "DELIVERED"),
             csv_record("S0000002", "2026-03-01", "UNKNOWN", "DELIVERED")]
    winners = upsert.latest_per_id(upsert.upsert_candidates(feedmod.bronze(feed_frame(spark, lines))))
    rows = {r["shipment_id"]: r for r in winners.collect()}
    assert set(rows) == {"S0000001"}
    assert rows["S0000001"]["status"] == "Delivered" and str(rows["S0000001"]["delivery_date"]) == "2026-03-04"


def test_refresh_equals_full_rebuild(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.ensure(TRUSTED, tables.table_path(sf001, tables.TRUSTED))
    previous = store.read(TRUSTED)
    build_gold_tables(store, previous)
    merged = upsert_trusted(store, feedmod.bronze(tables.feed(spark, sf001)))
    refreshed = refresh_gold(store, previous, merged)
    full = dimensions.build_gold(merged)
    assert same(refreshed, full["fact_shipments"])
    for name in ("dim_carrier", "dim_status", "dim_status_reason", "dim_location"):
        assert same(store.read(name), full[name])


def test_upsert_rewrites_only_touched_months(spark, sf001):
    from tests.conftest import csv_record, feed_frame
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.ensure(TRUSTED, tables.table_path(sf001, tables.TRUSTED))
    first = upsert_trusted(store, feedmod.bronze(tables.feed(spark, sf001)))
    folders = store.part_folders(TRUSTED)
    assert folders and len(folders) > 2
    moved = first.where("shipment_date >= DATE'2026-02-01' AND shipment_date < DATE'2026-03-01'").orderBy(
        "shipment_id").first()["shipment_id"]
    # One id moves from February to March, one new id lands in March.
    lines = [csv_record(moved, "2026-03-02", "2026-03-05", "DELIVERED"),
             csv_record("S99999999", "2026-03-03", None, "PENDING")]
    later = feedmod.bronze(feed_frame(spark, lines))
    merged = upsert_trusted(store, later)
    assert same(merged, upsert.apply_winners(first, upsert.upsert_winners(later)))
    after = store.part_folders(TRUSTED)
    changed = {m for m in after if after[m] != folders.get(m)}
    assert changed == {"2026-02", "2026-03"}
    assert set(after) == set(folders)
    row = merged.where(f"shipment_id = '{moved}'").first()
    assert str(row["shipment_date"]) == "2026-03-02" and row["status"] == "Delivered"


def test_records_that_break_a_rule_are_held_back(spark, sf0001):
    """An older sound record wins over a newer one held back; without rules nothing is."""
    from tests.conftest import csv_record, feed_frame
    lines = [csv_record("S7654321", "2026-03-01", None, "PENDING", carrier="Kestrel Parcel"),
             csv_record("S7654321", "2026-03-01", "2026-03-04", "DELIVERED", carrier=None),
             csv_record("S7654322", "2026-03-01", "2026-03-04", "RETURNED", carrier=None)]
    bronze = feedmod.bronze(feed_frame(spark, lines))
    schema = tables.check_rules(spark, sf0001).schema
    rules = spark.createDataFrame([
        {"rule_id": 9, "model": TRUSTED, "column_name": "carrier", "test": "not_null", "severity": "error"},
        {"rule_id": 3, "model": TRUSTED, "column_name": "status", "test": "accepted_values", "severity": "error",
         "accepted_values": ["Pending", "Delivered"]},
        {"rule_id": 1, "model": TRUSTED, "column_name": "carrier", "test": "not_null", "severity": "warn"}], schema)
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.ensure(TRUSTED, tables.table_path(sf0001, tables.TRUSTED))
    held = merge_checked(store, bronze, rules)
    assert sorted((r.line_no, r.shipment_id, r.broken_rules, r.in_trusted) for r in held.collect()) == [
        (3, "S7654321", [9], True), (4, "S7654322", [3, 9], False)]
    assert [r.status for r in store.read(TRUSTED).where("shipment_id = 'S7654321'").collect()] == ["Pending"]
    assert store.read("run_counts").first().asDict() == {"bronze": 3, "candidates": 3, "held_back": 2, "merged": 1}
    assert merge_checked(store, bronze, rules.limit(0)).count() == 0
    assert store.read(TRUSTED).where("shipment_id like 'S765432%'").count() == 2
