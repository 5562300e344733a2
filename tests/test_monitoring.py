"""Monitoring jobs against counts taken row by row from the same cleansing outcomes."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from dockyard.functions.ids import normalize_id
from dockyard.operators import cleanse
from dockyard.plans import maintenance, monitoring
from dockyard.plans.cleansing import bronze_of
from dockyard.sources import tables
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def outcomes(spark, sf0001):
    return cleanse.bronze_outcomes(bronze_of(spark, sf0001)).withColumn("day", F.to_date("landed_at")).collect()


def percent(part: int, total: int) -> int:
    """Hundredths of a per cent, rounded half up."""
    return (20000 * part + total) // (2 * total)


def test_quarantine_volume_daily(spark, sf0001, outcomes):
    rows, bad = Counter(r.day for r in outcomes), Counter(r.day for r in outcomes if r.quarantined)
    found = {(r.landed_day, r.bronze_rows, r.quarantined_rows, int(r.quarantine_rate * 100))
             for r in monitoring.quarantine_volume_daily(spark, sf0001).collect()}
    assert found == {(d, n, bad[d], percent(bad[d], n)) for d, n in rows.items()}


def test_silver_yield_by_file(spark, sf0001, outcomes):
    rows, good, bad = (Counter(r.source_file for r in outcomes if keep(r)) for keep in (
        lambda r: True, lambda r: r.in_silver, lambda r: r.quarantined))
    found = {(r.source_file, r.bronze_rows, r.silver_rows, r.quarantined_rows, int(r.yield_percent * 100))
             for r in monitoring.silver_yield_by_file(spark, sf0001).collect()}
    assert found == {(f, n, good[f], bad[f], percent(good[f], n)) for f, n in rows.items()}


def test_open_snapshot_conflicts(spark, sf0001, outcomes):
    seen = defaultdict(lambda: ([], []))
    for r in outcomes:
        status = (r.status or "").strip(" ").upper()
        if r.norm_id is not None and status in ("PENDING", "IN_TRANSIT"):
            seen[r.norm_id][0].append(r.landed_at)
        elif r.norm_id is not None and status in ("DELIVERED", "FAILED", "RETURNED", "CANCELLED"):
            seen[r.norm_id][1].append(r.landed_at)
    found = {(r.shipment_id, r.open_rows, r.closed_rows, r.first_closed_at)
             for r in monitoring.open_snapshot_conflicts(spark, sf0001).collect()}
    assert found == {(i, len(a), len(b), min(b)) for i, (a, b) in seen.items() if a and b}


def test_defect_profile_counts_ids(spark, sf0001):
    found = {r.defect: r.rows for r in monitoring.defect_profile(spark, sf0001).collect()}
    ids = bronze_of(spark, sf0001).select("shipment_id", normalize_id(F.col("shipment_id")).alias("norm")).collect()
    assert found["id_missing"] == sum(r.shipment_id is None for r in ids)
    assert found["id_repaired"] == sum(r.shipment_id is not None and r.shipment_id != r.norm for r in ids)


def test_location_key_collisions(spark, sf0001):
    used = Counter(p for r in tables.trusted(spark, sf0001).select("origin", "destination").collect() for p in r if p is not None)
    rows = maintenance.location_key_collisions(spark, sf0001).collect()
    assert {r.place: r.shipments for r in rows} == used
    keys = Counter(r.location_key for r in rows)
    assert all(r.spellings == keys[r.location_key] for r in rows)
