"""Cleansing rules on edge rows, and the layer laws on the shared tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dockyard.operators import cleanse
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from tests.conftest import csv_record, feed_frame

D = "2026-03-10"
# (shipment_id, shipment_date, delivery_date, status); None is an empty field.
EDGE_ROWS = [
    ("S0000001", D, "2026-03-17", "DELIVERED"),
    ("0000002", D, "03/17/2026", "failed"),
    ("s0000003", D, "17-03-2026", "Delivered"),
    (" S0000004 ", "2026-03-01", "05-03-2026", "DELIVERED"),
    ("S0000005", D, None, "In_transit"),
    ("S0000006", D, "UNKNOWN", "DELIVERED"),
    ("S0000007", D, "NULL", "FAILED"),
    ("S0000008", D, None, "RETURNED"),
    (" S000009", D, "2026-03-17", "DELIVERED"),
    ("S0000010", "2026-03-01", "2026-03-04", "DELIVERED"),
    ("s0000010", "2026-03-05", "2026-03-08", "FAILED"),
    ("S0000012", "2026-03-01", "UNKNOWN", "DELIVERED"),
    ("S0000012", "2026-03-05", "2026-03-08", "DELIVERED"),
    ("S0000014", D, "2026-03-17", " FAILED "),
    ("S0000015", D, "2026-03-17", "LOST"),
    (None, D, "2026-03-17", "DELIVERED"),
    ("S0000017", D, "soon", "DELIVERED"),
    ("S-000018", D, "2026-03-17", "DELIVERED"),
    ("123", D, "2026-03-17", "DELIVERED"),
    ("S10000020", D, "2026/03/17", "DELIVERED"),
    ("S0000021", D, "UNKNOWN", "PENDING"),
    ("S0000022", D, "31-02-2026", "DELIVERED"),
    ("S0000023", D, None, "In Transit"),
    ("S0000010", None, "2026-03-09", "DELIVERED"),
]
QUARANTINED_ROWS = {6, 7, 8, 9, 11, 12, 13, 16, 19, 24}
SILVER = {
    "S0000001": ("2026-03-17", "Delivered"), "S0000002": ("2026-03-17", "Failed"),
    "S0000003": ("2026-03-17", "Delivered"), "S0000004": ("2026-05-03", "Delivered"),
    "S0000005": (None, "In Transit"), "S0000010": ("2026-03-04", "Delivered"),
    "S0000012": ("2026-03-08", "Delivered"), "S0000017": (None, "Delivered"),
    "S-000018": ("2026-03-17", "Delivered"), "S10000020": ("2026-03-17", "Delivered"),
    "S0000021": (None, "Pending"), "S0000022": (None, "Delivered"),
    "S0000023": (None, "In Transit"),
}


@pytest.fixture(scope="module")
def edge_bronze(spark):
    lines = [csv_record(i, s, d, st) for i, s, d, st in EDGE_ROWS]
    return feedmod.bronze(feed_frame(spark, lines)).cache()


def test_quarantine_edge_rows(edge_bronze):
    rows = cleanse.quarantine_with_reasons(edge_bronze).collect()
    assert {r["line_no"] - 1 for r in rows} == QUARANTINED_ROWS
    by_row = {r["line_no"] - 1: r for r in rows}
    assert by_row[11]["shipment_id"] == "S0000010" and by_row[11]["repeated_id"]
    assert by_row[16]["shipment_id"] is None and by_row[16]["invalid_id"]
    assert by_row[6]["missing_date"] and not by_row[6]["repeated_id"]
    assert by_row[24]["repeated_id"] and not by_row[24]["missing_date"]
    assert all(r["missing_date"] or r["invalid_id"] or r["repeated_id"] for r in rows)


def test_quarantine_output_columns(edge_bronze):
    q = {(r["shipment_id"], r["status"]) for r in cleanse.quarantine(edge_bronze).collect()}
    assert ("S0000010", "FAILED") in q and ("S000009", "DELIVERED") in q and ("S123", "DELIVERED") in q


def test_silver_edge_rows(edge_bronze):
    rows = cleanse.silver(edge_bronze).collect()
    got = {r["shipment_id"]: (str(r["delivery_date"]) if r["delivery_date"] else None, r["status"])
           for r in rows}
    assert got == SILVER
    assert all(r["created_at"] == r["shipment_date"] and r["updated_at"] == r["delivery_date"]
               for r in rows)


def test_staging_keeps_bad_ids_and_drops_unknown_status(edge_bronze):
    ids = {r["shipment_id"] for r in cleanse.staging(edge_bronze).collect()}
    assert "S000009" in ids and "S123" in ids
    assert "S0000014" not in ids and "S0000015" not in ids


def test_both_and_neither(edge_bronze):
    found = {(r["line_no"] - 1, r["found_in"]) for r in cleanse.both_or_neither(edge_bronze).collect()}
    assert (13, "both") in found
    assert (14, "neither") in found and (15, "neither") in found


def test_cost_overflow_raises(spark):
    bronze = feedmod.bronze(feed_frame(spark, [csv_record("S0000001", D, "2026-03-11", "DELIVERED",
                                                          cost="100000.00")]))
    with pytest.raises(Exception):
        cleanse.silver(bronze).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layer_laws(spark, data_root, folder):
    bronze = feedmod.bronze(tables.feed(spark, os.path.join(data_root, folder))).cache()
    counts = {r["layer"]: r["rows"] for r in cleanse.layer_counts(bronze).collect()}
    assert counts["silver"] <= counts["staging"] <= counts["bronze"]
    assert (counts["quarantine"] + counts["silver"] - counts["in_both"] + counts["in_neither"]
            == counts["bronze"])
    silver = cleanse.silver(bronze)
    assert silver.count() == silver.select("shipment_id").distinct().count() == counts["silver"]
    assert cleanse.quarantine(bronze).count() == counts["quarantine"]


def test_same_result_after_repartition(spark, sf001):
    bronze = feedmod.bronze(tables.feed(spark, sf001))
    a = cleanse.silver(bronze)
    b = cleanse.silver(bronze.repartition(7, "line_no"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    qa = cleanse.quarantine(bronze)
    qb = cleanse.quarantine(bronze.repartition(5))
    assert qa.exceptAll(qb).count() == 0 and qb.exceptAll(qa).count() == 0


def test_rank_is_earliest_shipment_date_then_landing(spark):
    later = dt.datetime(2026, 3, 10, 9, 0)
    lines = [csv_record("S0000001", "2026-03-05", "2026-03-06", "DELIVERED"),
             csv_record("S0000001", "2026-03-02", "2026-03-03", "FAILED")]
    bronze = feedmod.bronze(feed_frame(spark, lines, start=later))
    kept = cleanse.staging(bronze).collect()
    assert len(kept) == 1 and kept[0]["status"] == "Failed"
    q = cleanse.quarantine_with_reasons(bronze).collect()
    assert [r["line_no"] for r in q] == [2]
