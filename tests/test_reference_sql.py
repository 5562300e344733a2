"""Jobs against the DuckDB reference SQL kept beside them, on the sf0.01 tables.

Each ``<NAME>_SQL`` constant of a jobs module states independently what the
job ``<name>`` returns; both results are compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from dockyard.plans import cleansing, gold, monitoring, reporting, service

MODULES = [cleansing, gold, monitoring, reporting, service]
TABLES = ["shipment_feed", "trusted_shipments", "landed_files", "check_rules", "lane_promises", "orders"]


def cases():
    out = []
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    out.append(pytest.param(module, name, getattr(module, attr), id=name))
    return out


def norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (Decimal, float)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def rows_key(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", cases())
def test_job_matches_reference_sql(spark, data_root, folder, module, name, sql):
    data_dir = os.path.join(data_root, folder)
    duck = duck_for(data_dir)
    df = getattr(module, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cursor = duck.execute(sql)
    expected_cols = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert df.columns == expected_cols
    assert rows_key(got) == rows_key(expected)
