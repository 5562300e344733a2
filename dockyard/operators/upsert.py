"""Incremental maintenance of the trusted table and the star schema.

The upsert merges newly landed records into the trusted table: each valid,
lifecycle-complete bronze record is converted by the silver rules, the latest
arrival per id wins, and it replaces the trusted row of that id or is
inserted. The gold refresh then recomputes the (small) dimensions and
rebuilds only the fact rows that can have changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.dates import parse_mixed_date
from dockyard.functions.ids import is_valid_id, normalize_id
from dockyard.functions.text import map_status, passes_lifecycle
from dockyard.operators import dimensions
from dockyard.operators.cleanse import SILVER_COLUMNS, to_money
from dockyard.operators.joins import location_spellings
from dockyard.operators.quality import Rule
from dockyard.rules import DEFAULT_RULES, Rules


def upsert_candidates(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bronze records fit for the trusted table, converted by the silver rules, not deduplicated."""
    label = map_status(F.col("status"), rules)
    norm = normalize_id(F.col("shipment_id"), rules)
    kept = bronze.where(passes_lifecycle(label, F.col("delivery_date"), rules)
                        & is_valid_id(norm, rules))
    delivery = parse_mixed_date(F.replace(F.col("delivery_date"), F.lit("/"), F.lit("-")))
    return kept.select(
        "landed_at", "source_file", "line_no",
        norm.alias("shipment_id"),
        "shipment_date",
        delivery.alias("delivery_date"),
        F.trim(label).alias("status"),
        F.trim("failure_reason").alias("status_reason"),
        F.trim("origin").alias("origin"),
        F.trim("destination").alias("destination"),
        F.trim("carrier").alias("carrier"),
        to_money(F.col("shipping_cost"), rules).alias("shipping_cost"),
    ).withColumns({"created_at": F.col("shipment_date"), "updated_at": F.col("delivery_date")})


def broken_rules(rules: list[Rule]) -> Column:
    """The ids of the not-null and accepted-values rules that a row breaks, in ascending order."""
    broken = []
    for rule in rules:
        value = F.col(rule.column_name)
        fails = value.isNull() if rule.test == "not_null" else ~value.cast("string").isin(*(rule.accepted_values or ()))
        broken.append(F.when(fails, F.lit(rule.rule_id).cast("long")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*broken)))) if broken else F.array().cast("array<bigint>")


def latest_per_id(candidates: DataFrame) -> DataFrame:
    """The latest arrival per id (landed_at, then source_file, then line_no, largest wins)."""
    payload = [c for c in SILVER_COLUMNS if c != "shipment_id"]
    latest = candidates.groupBy("shipment_id").agg(
        F.max(F.struct("landed_at", "source_file", "line_no", *payload)).alias("_w"))
    return latest.select("shipment_id", *[F.col(f"_w.{c}").alias(c) for c in payload])


def upsert_winners(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per id, the trusted row its latest fit arrival makes."""
    return latest_per_id(upsert_candidates(bronze, rules)).select(*SILVER_COLUMNS)


def apply_winners(trusted: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners replace the rows of their ids or are added; other rows stay as they were."""
    untouched = trusted.select(*SILVER_COLUMNS).join(
        winners.select("shipment_id"), "shipment_id", "left_anti")
    return untouched.unionByName(winners)


def merge_trusted(trusted: DataFrame, bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The merged trusted table: winners replace or add rows; other rows stay as they were."""
    return apply_winners(trusted, upsert_winners(bronze, rules))


def shipment_month(shipment_date: Column) -> Column:
    """The part a trusted row is kept in: its shipment month, or ``none`` without a date."""
    return F.coalesce(F.date_format(shipment_date, "yyyy-MM"), F.lit("none"))


def touched_months(trusted: DataFrame, winners: DataFrame) -> DataFrame:
    """Months a merge changes: those the winners enter and those their old rows leave.

    Only the id and date columns of the trusted table are read, and the ids
    are matched with a semi join; the result has one row per month.
    """
    leaving = trusted.select("shipment_id", "shipment_date").join(
        winners.select("shipment_id"), "shipment_id", "left_semi")
    return (winners.select(shipment_month(F.col("shipment_date")).alias("month"))
            .unionByName(leaving.select(shipment_month(F.col("shipment_date")).alias("month")))
            .distinct())


def changed_ids(previous: DataFrame, merged: DataFrame) -> DataFrame:
    """Ids whose merged row is new or differs from the previous row in any column."""
    old = previous.select(*SILVER_COLUMNS, F.lit(True).alias("_known"))
    joined = merged.select(*SILVER_COLUMNS).alias("n").join(old.alias("o"), "shipment_id", "left")
    same = F.lit(True)
    for c in SILVER_COLUMNS[1:]:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    differs = F.col("_known").isNull() | ~same
    return joined.where(differs).select("shipment_id")


def affected_ids(previous_places: DataFrame, merged: DataFrame, changed: DataFrame,
                 places: DataFrame) -> DataFrame:
    """Ids of shipments whose fact rows can differ.

    A row can differ when its shipment changed, or when one of its places is a
    spelling of a place-dimension row that was added or removed (a new row for
    a bare city adds matches to unchanged shipments).
    """
    old_spell = location_spellings(previous_places).select("location_key", "_spelling")
    new_spell = location_spellings(places).select("location_key", "_spelling")
    delta = old_spell.exceptAll(new_spell).unionByName(new_spell.exceptAll(old_spell))
    touched_places = delta.select(F.col("_spelling").alias("_place")).distinct()
    by_origin = merged.join(touched_places, F.col("origin") == F.col("_place"), "left_semi")
    by_destination = merged.join(touched_places, F.col("destination") == F.col("_place"), "left_semi")
    return changed.unionByName(by_origin.select("shipment_id")).unionByName(
        by_destination.select("shipment_id")).distinct()


def refresh_fact(previous_fact: DataFrame, previous_places: DataFrame, merged: DataFrame,
                 changed: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """The fact over ``merged`` from the old fact, rebuilding only rows that can differ."""
    affected = affected_ids(previous_places, merged, changed, gold["dim_location"])
    kept = previous_fact.join(affected, "shipment_id", "left_anti")
    rebuilt_input = merged.join(affected, "shipment_id", "left_semi")
    rebuilt = dimensions.fact_shipments(rebuilt_input, gold["dim_location"])
    return kept.unionByName(rebuilt)
