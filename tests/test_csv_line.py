"""Splitting landed CSV lines into bronze records."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockyard.functions import csv_line
from dockyard.sources import feed as feedmod
from tests.conftest import csv_record, feed_frame


def split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(csv_line.raw_fields(F.col("line")).alias("f"),
                     csv_line.is_well_formed(csv_line.raw_fields(F.col("line")), 3).alias("ok")).collect()
    return [(list(r["f"]), r["ok"]) for r in rows]


def test_field_boundaries(spark):
    got = split(spark, ['a,b,c', ',a,', '"x, y",2,3', '"ab""c",d,e', 'a,b,"open, x', '', 'a,b'])
    assert got[0] == (["a", "b", "c"], True)
    assert got[1] == (["", "a", ""], True)
    assert got[2] == (['"x, y"', "2", "3"], True)
    assert got[3] == (['"ab""c"', "d", "e"], True)
    assert got[4] == (["a", "b", '"open, x'], False)
    assert got[5] == ([""], False)
    assert got[6] == (["a", "b"], False)


def test_unquote_keeps_spaces_and_nulls_empty(spark):
    df = spark.createDataFrame([('"a ""b"", c"',), (" x ",), ("",), ('""',)], "f string")
    got = [r[0] for r in df.select(csv_line.unquote(F.col("f"))).collect()]
    assert got == ['a "b", c', " x ", None, None]


def test_bronze_types_and_landing_columns(spark):
    lines = [
        csv_record(" S0000001 ", "2026-03-10", "03/17/2026", " delivered ", origin="Brennmoor, Estmark",
                   cost="12.50"),
        csv_record("S0000002", "2026-13-01", None, "PENDING", cost="abc"),
        csv_record("S0000003", "2026-03-10", "NULL", "FAILED", reason='Address not found - "gate" code'),
    ]
    bronze = feedmod.bronze(feed_frame(spark, lines)).orderBy("line_no").collect()
    assert [r["line_no"] for r in bronze] == [2, 3, 4]
    first, second, third = bronze
    assert first["shipment_id"] == " S0000001 " and first["status"] == " delivered "
    assert first["origin"] == "Brennmoor, Estmark" and first["shipping_cost"] == 12.5
    assert first["delivery_date"] == "03/17/2026" and str(first["shipment_date"]) == "2026-03-10"
    assert second["shipment_date"] is None and second["shipping_cost"] is None
    assert second["delivery_date"] is None
    assert third["delivery_date"] == "NULL"
    assert third["failure_reason"] == 'Address not found - "gate" code'


def test_copies_parse_once_and_malformed_lines_are_listed(spark):
    good = csv_record("S0000001", "2026-03-10", "2026-03-12", "DELIVERED")
    cut = good[:25]
    open_quote = 'S0000004,2026-03-10,,PENDING,Not applicable,Kestrel Parcel,1.00,Lantern Bay,"Lowmarsh, Cal'
    feed = feed_frame(spark, [good, cut, open_quote])
    feed = feed.unionByName(feed.where("line_no = 2"))
    assert feedmod.bronze(feed).count() == 1
    bad = {r["line_no"]: r for r in feedmod.malformed_lines(feed).collect()}
    assert set(bad) == {3, 4}
    assert bad[3]["field_count"] == 3
    assert bad[4]["field_count"] == 9
    assert bad[4]["line"] == open_quote
