"""Declarative data-quality checks.

A rule names a table (model), a column and a test: ``not_null``, ``unique``,
``accepted_values`` or ``relationships``. Failures count as follows:

- not_null: rows whose column is NULL;
- unique: distinct non-NULL values occurring more than once;
- accepted_values: distinct non-NULL values outside the list;
- relationships: rows whose non-NULL value is absent from the parent column.

The outcome is ``pass`` with no failures, else the rule's severity. The rule
list is a small configuration table, read once to build the plan; the data
work stays in Spark: all not-null and accepted-values rules of a table share
one aggregation pass, each unique rule is one grouped count, and each
relationship rule one anti join against the parent's distinct values.
"""

from __future__ import annotations

from functools import reduce
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.marts import count_where
from dockyard.operators.reports import attach_total

REPORT_COLUMNS = ["rule_id", "model", "column_name", "test", "severity", "failures", "outcome"]


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    test: str
    severity: str
    accepted_values: tuple[str, ...] | None = None
    to_model: str | None = None
    to_column: str | None = None


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """The rule definitions (a small configuration table) as plain values."""
    out = []
    for r in rules_df.orderBy("rule_id").collect():
        values = tuple(r["accepted_values"]) if r["accepted_values"] is not None else None
        out.append(Rule(int(r["rule_id"]), r["model"], r["column_name"], r["test"],
                        r["severity"], values, r["to_model"], r["to_column"]))
    return out


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values occurring more than once, with their counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL value has no equal value in the parent column."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def _long(wide: DataFrame) -> DataFrame:
    """A one-row frame of ``r<rule_id>`` failure counts as (rule_id, failures) rows."""
    return wide.unpivot([], wide.columns, "_rule", "failures").select(
        F.substring("_rule", 2, 20).cast("long").alias("rule_id"),
        F.col("failures").cast("long").alias("failures"))


def _orphan_counts(child: DataFrame, rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of several relationships rules of one child table, in one pass over it.

    Each parent's distinct keys are left-joined in turn (many-to-one, so no
    row is multiplied); adaptive execution broadcasts a key set whose measured
    size is small and otherwise shuffles. One aggregation counts all rules.
    """
    joined = child
    counts = []
    for rule in rules:
        key, hit = f"_key{rule.rule_id}", f"_hit{rule.rule_id}"
        keys = (tables[rule.to_model].select(F.col(rule.to_column).alias(key))
                .where(F.col(key).isNotNull()).distinct().withColumn(hit, F.lit(True)))
        joined = joined.join(keys, F.col(rule.column_name) == F.col(key), "left")
        counts.append(count_where(F.col(rule.column_name).isNotNull() & F.col(hit).isNull())
                      .alias(f"r{rule.rule_id}"))
    return joined.agg(*counts)


def _failures_by_rule(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    parts: list[DataFrame] = []
    by_model: dict[str, list[Rule]] = {}
    for rule in rules:
        by_model.setdefault(rule.model, []).append(rule)
    for model, model_rules in by_model.items():
        df = tables[model]
        single_pass = []
        relationships: list[Rule] = []
        for rule in model_rules:
            col = F.col(rule.column_name)
            if rule.test == "not_null":
                single_pass.append(count_where(col.isNull()).alias(f"r{rule.rule_id}"))
            elif rule.test == "accepted_values":
                outside = F.when(col.isNotNull() & ~col.isin(*(rule.accepted_values or ())), col)
                single_pass.append(F.count_distinct(outside).cast("long").alias(f"r{rule.rule_id}"))
            elif rule.test == "unique":
                parts.append(repeated_values(df, rule.column_name).agg(
                    F.count(F.lit(1)).alias("failures")).select(
                    F.lit(rule.rule_id).cast("long").alias("rule_id"), "failures"))
            elif rule.test == "relationships":
                relationships.append(rule)
            else:
                raise ValueError(f"unknown test {rule.test!r} in rule {rule.rule_id}")
        if single_pass:
            parts.append(_long(df.agg(*single_pass)))
        if relationships:
            parts.append(_long(_orphan_counts(df, relationships, tables)))
    return reduce(DataFrame.unionByName, parts)


def run_checks(rules_df: DataFrame, tables: dict[str, DataFrame],
               models: set[str] | None = None) -> DataFrame:
    """One row per rule (optionally of some models only) with failures and outcome."""
    rules = [r for r in read_rules(rules_df) if models is None or r.model in models]
    if not rules:
        return rules_df.limit(0).select(
            "rule_id", "model", "column_name", "test", "severity",
            F.lit(0).cast("long").alias("failures"), F.lit("pass").alias("outcome")).select(*REPORT_COLUMNS)
    failures = _failures_by_rule(tables, rules)
    meta = rules_df.select("rule_id", "model", "column_name", "test", "severity")
    if models is not None:
        meta = meta.where(F.col("model").isin(*models))
    joined = meta.join(failures, "rule_id", "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("long"))
    outcome = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return joined.withColumn("outcome", outcome).select(*REPORT_COLUMNS)


def with_verdict(report: DataFrame) -> DataFrame:
    """Adds ``publishable``: true on every row when no rule ended in ``error``."""
    verdict = report.agg(
        (F.count_if(F.col("outcome") == "error") == 0).alias("publishable"))
    return attach_total(report, verdict)


def unique_violations(rules_df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for rule in read_rules(rules_df):
        if rule.test != "unique":
            continue
        parts.append(repeated_values(tables[rule.model], rule.column_name).select(
            F.lit(rule.rule_id).cast("long").alias("rule_id"),
            F.col(rule.column_name).cast("string").alias("value"), "occurrences"))
    return _union(parts, "rule_id long, value string, occurrences long",
                  rules_df.sparkSession)


def orphan_keys(rules_df: DataFrame, tables: dict[str, DataFrame],
                id_column: str = "shipment_id") -> DataFrame:
    parts = []
    for rule in read_rules(rules_df):
        if rule.test != "relationships":
            continue
        orphans = orphan_rows(tables[rule.model], rule.column_name, tables[rule.to_model],
                              rule.to_column)
        parts.append(orphans.select(
            F.lit(rule.rule_id).cast("long").alias("rule_id"),
            F.col(id_column).alias("shipment_id"),
            F.col(rule.column_name).cast("string").alias("key_value")))
    return _union(parts, "rule_id long, shipment_id string, key_value string",
                  rules_df.sparkSession)


def _union(parts: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
