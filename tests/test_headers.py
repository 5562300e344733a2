"""Files read by their own header: order doesn't matter, unknown layouts are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockyard.plans.cleansing import import_files_by_header
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from tests.conftest import HEADER, csv_record, feed_frame

ORDER = [4, 8, 0, 3, 1, 7, 2, 6, 5]


def reordered(line):
    """The fields of CSV lines in another order, header lines included."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(feedmod.csv_line.FIELD_PATTERN), 1)
    return F.when(F.size(fields) == 9, F.concat_ws(",", *[F.get(fields, F.lit(i)) for i in ORDER])).otherwise(line)


def test_reordering_whole_files_changes_only_the_layout(spark, sf0001, tmp_path):
    feed = tables.feed(spark, sf0001)
    feed.withColumn("line", reordered(F.col("line"))).write.parquet(f"{tmp_path}/shipment_feed.parquet")
    before, after = import_files_by_header(spark, sf0001), import_files_by_header(spark, str(tmp_path))
    assert {r.layout for r in before.collect()} == {"agreed"} and {r.layout for r in after.collect()} == {"reordered"}
    columns = ["source_file", "records", "first_shipment_date", "last_shipment_date", F.round("total_cost", 4)]
    assert before.select(*columns).exceptAll(after.select(*columns)).count() == 0
    other = spark.read.parquet(f"{tmp_path}/shipment_feed.parquet")
    records, refused = feedmod.by_header(other, feedmod.file_layouts(other))
    assert records.exceptAll(feedmod.bronze(feed)).count() == 0 == feedmod.bronze(feed).exceptAll(records).count()
    assert refused.count() == 0


@pytest.mark.parametrize("header", [HEADER.replace("carrier", "Carrier"), HEADER + ",note", "carrier," * 8 + "origin",
                                    HEADER.replace("origin", "carrier"), HEADER.rsplit(",", 1)[0], "", None])
def test_unknown_headers_are_refused(spark, header):
    feed = feed_frame(spark, [csv_record("S0000001", "2026-03-01", None, "PENDING")], header=False)
    if header is not None:
        feed = feed.unionByName(feed.limit(1).withColumns({"line_no": F.lit(1).cast("long"), "line": F.lit(header)}))
    layouts = feedmod.file_layouts(feed)
    records, refused = feedmod.by_header(feed, layouts)
    assert layouts.first().layout == "refused" and records.count() == 0 and refused.count() == 1
