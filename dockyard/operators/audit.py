"""What cleansing changed: raw and clean values of every trusted record, with the landed line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.operators.cleanse import silver_rows
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.sources.feed import ROW_KEY

# Silver column: the bronze column it comes from.
AUDITED = {
    "shipment_id": "shipment_id", "delivery_date": "delivery_date", "status": "status",
    "status_reason": "failure_reason", "origin": "origin", "destination": "destination",
    "carrier": "carrier",
}


def changed_values(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per silver record and column whose value isn't exactly the landed text.

    The raw values travel through the cleansing with their record, so no join brings them
    back. A date that can't be read has a null ``clean_value``; null differs from empty text.
    """
    raw = F.struct(*[F.col(source).alias(name) for name, source in AUDITED.items()])
    clean = silver_rows(bronze.withColumn("raw", raw), rules, carried=["raw"])
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"raw.{name}").alias("raw_value"),
                                F.col(name).cast("string").alias("clean_value")) for name in AUDITED])
    changed = F.filter(values, lambda v: ~v.raw_value.eqNullSafe(v.clean_value))
    return clean.select(*ROW_KEY, "shipment_id", F.inline(changed))
