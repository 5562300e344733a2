"""Streams over a landing folder equal the batch results, across batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from dockyard.operators import cleanse
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from dockyard.streaming import cleansing_stream, counts_stream
from dockyard.streaming.jobs import run_to_completion


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The landing table written as files in landing order (about 6 files)."""
    feed = tables.feed(spark, sf0001)
    root = tempfile.mkdtemp(prefix="landing-")
    bounds = feed.select(F.percentile_approx(F.unix_seconds("landed_at"), [0.2, 0.4, 0.6, 0.8]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = feed
        if edges[i] is not None:
            part = part.where(F.unix_seconds("landed_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_seconds("landed_at") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(root, f"part{i:02d}"))
    folder = os.path.join(root, "files")
    os.makedirs(folder)
    for i in range(len(edges) - 1):
        src = os.path.join(root, f"part{i:02d}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(src, name), os.path.join(folder, f"{i:02d}-{name}"))
    return folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleansing_stream_equals_batch(spark, sf0001, landing):
    out = tempfile.mkdtemp(prefix="stream-out-")
    query = cleansing_stream.start_cleansing_stream(
        spark, landing, out, os.path.join(out, "_cp"), max_files_per_trigger=1, available_now=True)
    run_to_completion(query)
    bronze = feedmod.bronze(tables.feed(spark, sf0001))
    assert same(cleansing_stream.stored_silver(spark, out), cleanse.silver(bronze))
    quarantine = cleanse.quarantined_rows(bronze).select(
        "source_file", "line_no", *cleanse.QUARANTINE_COLUMNS)
    assert same(cleansing_stream.stored_quarantine(spark, out), quarantine)
    expected_counts = cleanse.silver(bronze).groupBy("carrier", "status").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("shipping_cost").alias("cost"))
    assert same(cleansing_stream.stored_carrier_status_counts(spark, out), expected_counts)


def test_cleansing_stream_restart(spark, sf0001, landing):
    out = tempfile.mkdtemp(prefix="stream-restart-")
    cp = os.path.join(out, "_cp")
    first = cleansing_stream.start_cleansing_stream(spark, landing, out, cp, max_files_per_trigger=2)
    deadline = time.time() + 120
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress["batchId"] < 0):
        time.sleep(1)
    first.stop()
    second = cleansing_stream.start_cleansing_stream(
        spark, landing, out, cp, max_files_per_trigger=2, available_now=True)
    run_to_completion(second)
    bronze = feedmod.bronze(tables.feed(spark, sf0001))
    assert same(cleansing_stream.stored_silver(spark, out), cleanse.silver(bronze))


def test_counting_streams(spark, sf0001, landing):
    out = tempfile.mkdtemp(prefix="stream-counts-")
    run_to_completion(counts_stream.start_landing_counts_stream(
        spark, landing, out, os.path.join(out, "_cp1"), max_files_per_trigger=1, available_now=True))
    hourly = counts_stream.stored_landing_counts(spark, out)
    feed = tables.feed(spark, sf0001)
    from dockyard.functions.dates import utc_hour_start
    from dockyard.sources.feed import with_line_shape
    hours = feed.withColumn("window_start", utc_hour_start(F.col("landed_at")))
    lines = hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("lines"),
                                              F.count_distinct("source_file").alias("files"))
    data = with_line_shape(hours.where("line_no > 1").dropDuplicates(["source_file", "line_no"]))
    data_counts = data.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(~F.col("well_formed")).alias("malformed"))
    expected = lines.join(data_counts, "window_start", "left").fillna(0)
    assert same(hourly.select(*expected.columns), expected)

    run_to_completion(counts_stream.start_late_split_stream(
        spark, landing, out, os.path.join(out, "_cp2"), max_files_per_trigger=1, available_now=True))
    daily = counts_stream.stored_daily_split(spark, out)
    bronze = feedmod.bronze(feed).where(F.col("shipment_date").isNotNull())
    late = F.unix_seconds("landed_at") >= F.unix_date("shipment_date").cast("long") * 86400 + 8 * 86400
    expected_daily = bronze.groupBy("shipment_date").agg(
        F.count_if(~late).cast("long").alias("on_time_rows"), F.count_if(late).cast("long").alias("late_rows"))
    assert same(daily, expected_daily)
    assert counts_stream.stored_late_rows(spark, out).count() == bronze.where(late).count()


def test_compacted_partials_keep_results(spark, sf0001, landing):
    out = tempfile.mkdtemp(prefix="stream-compact-")
    run_to_completion(cleansing_stream.start_cleansing_stream(
        spark, landing, out, os.path.join(out, "_cp"), max_files_per_trigger=1, available_now=True))
    bronze = feedmod.bronze(tables.feed(spark, sf0001))
    quarantine = cleanse.quarantined_rows(bronze).select("source_file", "line_no", *cleanse.QUARANTINE_COLUMNS)
    assert cleansing_stream.compact_partials(spark, out, through=1) == 1
    assert cleansing_stream.compact_partials(spark, out, through=1) is None
    assert same(cleansing_stream.stored_silver(spark, out), cleanse.silver(bronze))
    last = cleansing_stream.compact_partials(spark, out)
    assert last is not None and last > 1
    assert same(cleansing_stream.stored_silver(spark, out), cleanse.silver(bronze))
    assert same(cleansing_stream.stored_quarantine(spark, out), quarantine)
    partials = cleansing_stream.stored_events(spark, out).where(F.col("kind") != "row")
    assert partials.where(F.col("batch") <= last).groupBy("norm_id", "kind").count().where("count > 1").count() == 0


def test_a_file_landing_weeks_late_counts_in_full(spark, tmp_path):
    from tests.conftest import csv_record, feed_frame
    from dockyard.streaming import cleansing_stream, counts_stream

    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    record = lambda i: csv_record(f"S000000{i}", "2026-03-01", "2026-03-04", "DELIVERED")
    days = [dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 20), dt.datetime(2026, 3, 2)]
    for i, day in enumerate(days):
        feed_frame(spark, [record(i)], f"inbound/{i}.csv", day).coalesce(1).write.mode("append").parquet(source)
        for start, name in ((cleansing_stream.start_cleansing_stream, "silver"),
                            (counts_stream.start_landing_counts_stream, "hours"),
                            (counts_stream.start_late_split_stream, "days")):
            start(spark, source, f"{out}/{name}", f"{out}/{name}-state", available_now=True).awaitTermination()
    assert cleansing_stream.stored_silver(spark, f"{out}/silver").count() == 3
    hours = counts_stream.stored_landing_counts(spark, f"{out}/hours")
    assert hours.agg({"data_lines": "sum"}).first()[0] == 3
    assert counts_stream.stored_daily_split(spark, f"{out}/days").first()[1:] == (2, 1)


def test_an_unreadable_batch_is_an_error(spark, tmp_path):
    import pytest
    from dockyard.streaming.sinks import read_batches

    assert read_batches(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "b" / "batch=0").mkdir(parents=True)
    (tmp_path / "b" / "batch=0" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path / "b"), "a int").count()
