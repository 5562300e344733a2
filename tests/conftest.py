"""Shared fixtures: one local Spark session and builders of small landing tables."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

HEADER = ("shipment_id,shipment_date,delivery_date,status,failure_reason,carrier,shipping_cost,"
          "origin,destination")


@pytest.fixture(scope="session")
def spark():
    from dockyard.session import build_session

    work = tempfile.mkdtemp(prefix="dockyard-tests-")
    session = build_session("local[4]", "dockyard-tests", 4, extra={
        "spark.checkpoint.dir": work,
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.executorEnv.PYTHONPATH": ROOT,
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def feed_frame(spark, records, source_file="inbound/2026-03-10/gw00_00000.csv",
               start=dt.datetime(2026, 3, 10, 8, 0, 0), header=True):
    """A landing table from CSV record texts: one file, one line each, a minute apart."""
    rows = []
    if header:
        rows.append((source_file, 1, start, HEADER))
    for i, line in enumerate(records):
        rows.append((source_file, i + 2, start + dt.timedelta(minutes=i), line))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, line string")


def csv_record(shipment_id, shipment_date, delivery_date, status, reason="Delivered to recipient",
               carrier="Kestrel Parcel", cost="10.00", origin="Lantern Bay",
               destination="Lowmarsh, Calvera") -> str:
    """One CSV record; None is an empty field; values with commas or quotes are quoted."""
    def field(value):
        if value is None:
            return ""
        text = str(value)
        if "," in text or '"' in text:
            return '"' + text.replace('"', '""') + '"'
        return text
    return ",".join(field(v) for v in (shipment_id, shipment_date, delivery_date, status, reason,
                                       carrier, cost, origin, destination))
