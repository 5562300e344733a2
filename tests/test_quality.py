"""Declared checks: failure counting rules and the overall verdict."""

from __future__ import annotations

from dockyard.operators import quality

RULES_SCHEMA = ("rule_id bigint, model string, column_name string, test string, severity string, "
                "accepted_values array<string>, to_model string, to_column string")


def rules(spark, rows):
    return spark.createDataFrame(rows, RULES_SCHEMA)


def small_tables(spark):
    child = spark.createDataFrame(
        [(1, "Failed", 10), (1, "Lost", 99), (2, "Lost", 99), (None, None, None), (None, "Pending", 10)],
        "id int, status string, parent_id int")
    parent = spark.createDataFrame([(10,)], "parent_id int")
    return {"child": child, "parent": parent}


def test_failure_counts(spark):
    defs = rules(spark, [
        (1, "child", "id", "not_null", "error", None, None, None),
        (2, "child", "id", "unique", "error", None, None, None),
        (3, "child", "status", "accepted_values", "warn", ["Failed", "Pending"], None, None),
        (4, "child", "parent_id", "relationships", "error", None, "parent", "parent_id"),
        (5, "parent", "parent_id", "not_null", "error", None, None, None),
    ])
    report = {r["rule_id"]: r for r in quality.run_checks(defs, small_tables(spark)).collect()}
    assert [report[i]["failures"] for i in (1, 2, 3, 4, 5)] == [2, 1, 1, 2, 0]
    assert [report[i]["outcome"] for i in (1, 2, 3, 4, 5)] == ["error", "error", "warn", "error", "pass"]
    verdict = quality.with_verdict(quality.run_checks(defs, small_tables(spark))).collect()
    assert {r["publishable"] for r in verdict} == {False}


def test_verdict_passes_with_only_warnings(spark):
    defs = rules(spark, [(3, "child", "status", "accepted_values", "warn", ["Failed"], None, None)])
    verdict = quality.with_verdict(quality.run_checks(defs, small_tables(spark))).collect()
    assert verdict[0]["outcome"] == "warn" and verdict[0]["publishable"] is True


def test_violation_listings(spark):
    defs = rules(spark, [
        (2, "child", "id", "unique", "error", None, None, None),
        (4, "child", "parent_id", "relationships", "error", None, "parent", "parent_id"),
    ])
    tables = small_tables(spark)
    tables["child"] = tables["child"].withColumnRenamed("id", "shipment_id")
    defs = defs.replace("id", "shipment_id", subset=["column_name"])
    unique = quality.unique_violations(defs, tables).collect()
    assert [(r["rule_id"], r["value"], r["occurrences"]) for r in unique] == [(2, "1", 2)]
    orphans = sorted((r["shipment_id"], r["key_value"]) for r in quality.orphan_keys(defs, tables).collect())
    assert orphans == [(1, "99"), (2, "99")] or orphans == [("1", "99"), ("2", "99")]


def test_several_relationships_of_one_table(spark):
    child = spark.createDataFrame(
        [(1, 10, 7), (2, 99, 7), (3, 10, 9), (4, None, None), (5, 98, 9)],
        "id int, parent_id int, other_id int")
    parent = spark.createDataFrame([(10,)], "parent_id int")
    # Repeated and NULL parent keys must neither multiply child rows nor match anything.
    other = spark.createDataFrame([(7,), (7,), (8,), (None,)], "other_id int")
    defs = rules(spark, [
        (1, "child", "parent_id", "relationships", "error", None, "parent", "parent_id"),
        (2, "child", "other_id", "relationships", "warn", None, "other", "other_id"),
        (3, "child", "id", "not_null", "error", None, None, None),
    ])
    tables = {"child": child, "parent": parent, "other": other}
    report = {r["rule_id"]: r for r in quality.run_checks(defs, tables).collect()}
    assert [report[i]["failures"] for i in (1, 2, 3)] == [2, 2, 0]
    assert [report[i]["outcome"] for i in (1, 2, 3)] == ["error", "warn", "pass"]
