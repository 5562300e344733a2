"""Physical plans: filters and columns reach the scan, no Python in batch jobs."""

from __future__ import annotations


from dockyard.operators import cleanse, dimensions, reports
from dockyard.sources import feed as feedmod
from dockyard.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_text(feedmod.bronze(tables.feed(spark, sf001)))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_only_needed_columns(spark, sf001):
    plan = plan_text(reports.failure_rate_by_origin(tables.trusted(spark, sf001)))
    assert "ReadSchema: struct<status:string,origin:string,shipping_cost:decimal(7,2)>" in plan


def test_silver_has_one_shuffle_after_deduplication(spark, sf001):
    spark.catalog.clearCache()
    plan = plan_text(cleanse.silver(feedmod.bronze(tables.feed(spark, sf001))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Window" not in plan


def test_fact_joins_only_places(spark, sf001):
    trusted = tables.trusted(spark, sf001)
    fact = dimensions.fact_shipments(trusted, dimensions.dim_location(trusted))
    assert fact._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
