"""Cleansing: bronze rows to staging, silver and quarantine.

Two rankings of the same id are used on purpose. The quarantine ranks every
bronze row of a normalised id and sets aside all but the earliest; staging
first drops rows whose lifecycle is incomplete and then keeps the earliest
remaining row. The two outputs are therefore not a partition of bronze: a row
can be in both (its id's earliest row lacked a date) or in neither (an unknown
or padded status). ``layer_counts`` and ``both_or_neither`` expose this.

Rows of one id are ordered by shipment_date (NULL last), then landed_at,
source_file and line_no, which makes the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.dates import parse_mixed_date
from dockyard.functions.ids import is_valid_id, normalize_id
from dockyard.functions.text import map_status, needs_date_but_missing, passes_lifecycle, status_code
from dockyard.operators.dedup import first_per_key, flag_first
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.sources.feed import ROW_KEY

ID = "norm_id"
ORDER = ["_date_missing", "shipment_date", "landed_at", "source_file", "line_no"]

QUARANTINE_COLUMNS = ["shipment_id", "shipment_date", "delivery_date", "status", "failure_reason",
                      "origin", "destination", "carrier", "shipping_cost"]
STAGING_COLUMNS = ["shipment_id", "shipment_date", "delivery_date", "origin", "destination",
                   "status", "status_reason", "carrier", "shipping_cost"]
SILVER_COLUMNS = ["shipment_id", "shipment_date", "delivery_date", "status", "status_reason",
                  "origin", "destination", "carrier", "shipping_cost", "created_at", "updated_at"]


def prepare(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds the normalised id and the ordering helper used by every ranking."""
    return bronze.withColumns({
        ID: normalize_id(F.col("shipment_id"), rules),
        "_date_missing": F.col("shipment_date").isNull(),
    })


def quarantine_flags(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every bronze row with the three quarantine tests as definite booleans."""
    prepared = prepare(bronze, rules)
    ranked = flag_first(prepared, ID, ORDER, ROW_KEY, "_first")
    return ranked.withColumns({
        "missing_date": needs_date_but_missing(status_code(F.col("status")), F.col("delivery_date"), rules),
        "invalid_id": ~is_valid_id(F.col(ID), rules),
        "repeated_id": ~F.col("_first"),
    }).withColumn(
        "quarantined", F.col("missing_date") | F.col("invalid_id") | F.col("repeated_id"))


def quarantined_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantined bronze rows with their row key, reasons and output columns."""
    return quarantine_flags(bronze, rules).where("quarantined").select(
        *ROW_KEY,
        F.col(ID).alias("shipment_id"),
        "shipment_date",
        "delivery_date",
        status_code(F.col("status")).alias("status"),
        F.trim("failure_reason").alias("failure_reason"),
        F.trim("origin").alias("origin"),
        F.trim("destination").alias("destination"),
        F.trim("carrier").alias("carrier"),
        "shipping_cost",
        "landed_at",
        "missing_date", "invalid_id", "repeated_id",
    )


def quarantine(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The quarantine dataset: rows with a missing required date, a bad id or a repeated id."""
    return quarantined_rows(bronze, rules).select(*QUARANTINE_COLUMNS)


def quarantine_with_reasons(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quarantined_rows(bronze, rules).select(
        *ROW_KEY, "shipment_id", "missing_date", "invalid_id", "repeated_id")


def staging_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES, carried: Sequence[str] = ()) -> DataFrame:
    """Staging rows with their bronze row key, landing time and the ``carried`` bronze columns.

    Status maps by its upper-case form (untrimmed); rows with a complete
    lifecycle are normalised, then the earliest row of each id is kept with
    one map-side-combined aggregation.
    """
    labelled = prepare(bronze, rules).withColumn("_label", map_status(F.col("status"), rules))
    kept = labelled.where(passes_lifecycle(F.col("_label"), F.col("delivery_date"), rules))
    normalised = kept.select(
        ID, *ROW_KEY, "landed_at", "_date_missing", "shipment_date",
        F.replace(F.col("delivery_date"), F.lit("/"), F.lit("-")).alias("delivery_date"),
        F.trim("origin").alias("origin"),
        F.trim("destination").alias("destination"),
        F.trim("_label").alias("status"),
        F.trim("failure_reason").alias("status_reason"),
        F.trim("carrier").alias("carrier"),
        "shipping_cost",
        *carried,
    )
    payload = [c for c in normalised.columns if c not in ORDER and c != ID]
    firsts = first_per_key(normalised, ID, ORDER, payload)
    return firsts.withColumnRenamed(ID, "shipment_id").drop("_date_missing")


def staging(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return staging_rows(bronze, rules).select(*STAGING_COLUMNS)


def to_money(value, rules: Rules = DEFAULT_RULES):
    """Double to the trusted money type, rounding half up; overflow is an error."""
    wide = value.cast(f"decimal(38,{rules.cost_scale})")
    limit = 10 ** (rules.cost_precision - rules.cost_scale)
    return F.when(
        F.abs(wide) >= limit,
        F.raise_error(F.lit(f"shipping_cost does not fit decimal({rules.cost_precision},{rules.cost_scale})")),
    ).otherwise(wide).cast(f"decimal({rules.cost_precision},{rules.cost_scale})")


def silver_from_staging(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid ids only, parsed delivery date, exact cost and audit copies (no shuffle)."""
    valid = staged.where(is_valid_id(F.col("shipment_id"), rules))
    parsed = valid.withColumns({
        "delivery_date": parse_mixed_date(F.col("delivery_date")),
        "shipping_cost": to_money(F.col("shipping_cost"), rules),
    })
    return parsed.withColumns({
        "created_at": F.col("shipment_date"),
        "updated_at": F.col("delivery_date"),
    })


def silver_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES, carried: Sequence[str] = ()) -> DataFrame:
    """Silver rows keeping the bronze row key and ``carried`` columns of the row they came from."""
    return silver_from_staging(staging_rows(bronze, rules, carried), rules)


def silver(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return silver_rows(bronze, rules).select(*SILVER_COLUMNS)


def bronze_outcomes(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each bronze row with its quarantine tests, ``quarantined`` and ``in_silver``.

    One aggregation per id (combined map-side) finds its earliest row and its
    earliest lifecycle-complete row, which is the row staging keeps; both row
    keys go back to bronze in one join on the unique row key, so a hot id
    never lands in one task. ``in_silver``: the row is the kept row of a
    valid id.
    """
    prepared = prepare(bronze, rules).withColumn(
        "_passes", passes_lifecycle(map_status(F.col("status"), rules), F.col("delivery_date"), rules))
    ranked = F.struct(*[F.col(c) for c in ORDER])
    per_id = prepared.groupBy(ID).agg(
        F.min(ranked).alias("_all"), F.min(F.when(F.col("_passes"), ranked)).alias("_stage"))
    same = F.coalesce(F.col("_stage.source_file").eqNullSafe(F.col("_all.source_file"))
                      & F.col("_stage.line_no").eqNullSafe(F.col("_all.line_no")), F.lit(False))

    def mark(row: str, first: Column, staged: Column) -> Column:
        return F.struct(F.col(f"{row}.source_file").alias("source_file"),
                        F.col(f"{row}.line_no").alias("line_no"),
                        first.alias("_first"), staged.alias("_staged"))

    marks = per_id.select(F.explode(F.array(
        mark("_all", F.lit(True), same),
        F.when(F.col("_stage").isNotNull() & ~same, mark("_stage", F.lit(False), F.lit(True))),
    )).alias("_m")).where(F.col("_m").isNotNull()).select("_m.*")
    joined = prepared.drop("_passes").join(marks, ROW_KEY, "left")
    flagged = joined.withColumns({
        "_first": F.coalesce(F.col("_first"), F.lit(False)),
        "missing_date": needs_date_but_missing(status_code(F.col("status")), F.col("delivery_date"), rules),
        "invalid_id": ~is_valid_id(F.col(ID), rules),
    }).withColumn("repeated_id", ~F.col("_first"))
    return flagged.withColumns({
        "quarantined": F.col("missing_date") | F.col("invalid_id") | F.col("repeated_id"),
        "in_silver": F.coalesce(F.col("_staged"), F.lit(False)) & ~F.col("invalid_id"),
    }).drop("_staged")


def both_or_neither(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bronze rows found in both outputs or in neither, for reconciliation."""
    out = bronze_outcomes(bronze, rules)
    found = (F.when(F.col("quarantined") & F.col("in_silver"), F.lit("both"))
             .when(~F.col("quarantined") & ~F.col("in_silver"), F.lit("neither")))
    return out.withColumn("found_in", found).where(F.col("found_in").isNotNull()).select(
        *ROW_KEY, F.col(ID).alias("shipment_id"), "status", "found_in")


def layer_counts(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows per layer plus rows in both outputs and in neither, in one pass over bronze.

    Both rankings are minima over the same ordered row, so one aggregation
    per id (combined map-side; a hot id costs one partial row per task) gives
    its row count, earliest row and earliest lifecycle-complete row. Per id:
    staging keeps the complete row; silver keeps it when the id is valid;
    quarantine takes every row except a valid id's earliest row with its date
    present; a silver row is also quarantined when it lacks that date or is
    not the earliest; an earliest, dated row of a valid id that silver did not
    keep is in neither.
    """
    labelled = prepare(bronze, rules).withColumns({
        "_missing": needs_date_but_missing(status_code(F.col("status")), F.col("delivery_date"), rules),
        "_passes": passes_lifecycle(map_status(F.col("status"), rules), F.col("delivery_date"), rules),
    })
    ranked = F.struct(*[F.col(c) for c in ORDER], F.col("_missing"))
    per_id = labelled.groupBy(ID).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(ranked).alias("_all"),
        F.min(F.when(F.col("_passes"), ranked)).alias("_stage"))
    valid = is_valid_id(F.col(ID), rules)
    staged = F.col("_stage").isNotNull()
    stage_is_first = F.coalesce(
        F.col("_stage.source_file").eqNullSafe(F.col("_all.source_file"))
        & F.col("_stage.line_no").eqNullSafe(F.col("_all.line_no")), F.lit(False))
    clean_first = valid & ~F.col("_all._missing")
    totals = per_id.agg(
        F.sum("_rows").alias("bronze"),
        F.count_if(staged).alias("staging"),
        F.count_if(staged & valid).alias("silver"),
        (F.sum("_rows") - F.count_if(clean_first)).alias("quarantine"),
        F.count_if(staged & valid & (F.col("_stage._missing") | ~stage_is_first)).alias("in_both"),
        F.count_if(clean_first & (~staged | ~stage_is_first)).alias("in_neither"),
    )
    names = ["bronze", "staging", "silver", "quarantine", "in_both", "in_neither"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("layer"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
        for n in names
    ])).alias("r")).select("r.layer", "r.rows")
