"""The star schema: five dimensions and the shipment fact.

Dimensions hold one keyed row per distinct value of the trusted table (NULL
included); keys are MD5 surrogate keys of the value. The place dimension
serves origin and destination alike. The calendar covers one year. The fact
keeps every trusted shipment and swaps attributes for keys with left joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import dates
from dockyard.functions.keys import surrogate_key
from dockyard.operators.joins import location_spellings, lookup_location
from dockyard.rules import DEFAULT_RULES, Rules

FACT_COLUMNS = ["shipment_id", "shipment_date", "delivery_date", "shipment_date_key",
                "delivery_date_key", "status_key", "status_reason_key", "origin_key",
                "destination_key", "carrier_key", "shipping_cost", "created_at", "updated_at"]
DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "quarter", "month", "month_name",
                    "week_of_year", "day_of_month", "day_of_week", "day_name", "is_weekend"]


def keyed_values(df: DataFrame, col: str, key: str) -> DataFrame:
    """One row per distinct value of ``col`` (NULL is one row) with its surrogate key."""
    values = df.select(col).distinct()
    return values.select(surrogate_key(F.col(col)).alias(key), col)


def dim_carrier(trusted: DataFrame) -> DataFrame:
    return keyed_values(trusted, "carrier", "carrier_key")


def dim_status(trusted: DataFrame) -> DataFrame:
    return keyed_values(trusted, "status", "status_key")


def dim_status_reason(trusted: DataFrame) -> DataFrame:
    return keyed_values(trusted, "status_reason", "status_reason_key")


def distinct_places(trusted: DataFrame) -> DataFrame:
    """Distinct texts among origin and destination together, NULL included, one scan."""
    both = trusted.select(F.explode(F.array("origin", "destination")).alias("location"))
    return both.distinct()


def split_place(places: DataFrame, col: str = "location") -> DataFrame:
    """City before the first comma (untrimmed) and the trimmed second part."""
    return places.select(
        col,
        F.split_part(F.col(col), F.lit(","), F.lit(1)).alias("city"),
        F.trim(F.split_part(F.col(col), F.lit(","), F.lit(2))).alias("part2"),
    )


def dim_location(trusted: DataFrame) -> DataFrame:
    """Place dimension; the key hashes city and second part before the country fallback."""
    split = split_place(distinct_places(trusted))
    return split.select(
        surrogate_key(F.col("city"), F.col("part2")).alias("location_key"),
        "city",
        F.when(F.col("part2").isNull() | (F.col("part2") == ""), F.col("city"))
        .otherwise(F.col("part2")).alias("country"),
    )


def calendar_attributes(days: DataFrame, col: str = "full_date") -> DataFrame:
    d = F.col(col)
    return days.select(
        dates.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        dates.month_abbrev(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dates.weekday_sunday0(d).alias("day_of_week"),
        dates.day_abbrev(d).alias("day_name"),
        dates.weekday_sunday0(d).isin(0, 6).alias("is_weekend"),
    )


def date_spine(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per day of ``[calendar_start, calendar_end)``."""
    days = (rules.calendar_end - rules.calendar_start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(rules.calendar_start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return calendar_attributes(date_spine(spark, rules))


def calendar_key(day, rules: Rules = DEFAULT_RULES):
    """Date key when the day is in the calendar, else NULL (the calendar is contiguous)."""
    return F.when(dates.in_calendar(day, rules.calendar_start, rules.calendar_end),
                  dates.date_key(day))


def value_key(col: str) -> Column:
    """The key of a value's dimension row; NULL has no key in the fact."""
    return F.when(F.col(col).isNotNull(), surrogate_key(F.col(col)))


def fact_shipments(trusted: DataFrame, places: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every trusted shipment with its seven foreign keys.

    Carrier, status and reason keys are computed from the value, as in their
    dimensions, which hold every value of the trusted table; the place keys come
    from a left join on the exploded spellings of each place row (a bare city
    can match several rows, which multiplies the shipment); the calendar keys
    are computed from the date, since the calendar is a contiguous range of
    days whose key is a function of the day.
    """
    base = trusted.select(
        "shipment_id",
        F.col("shipment_date").cast("date").alias("shipment_date"),
        F.col("delivery_date").cast("date").alias("delivery_date"),
        "carrier", "status", "status_reason", "origin", "destination",
        "shipping_cost", "created_at", "updated_at",
    ).withColumns({
        "shipment_date_key": calendar_key(F.col("shipment_date"), rules),
        "delivery_date_key": calendar_key(F.col("delivery_date"), rules),
        "carrier_key": value_key("carrier"),
        "status_key": value_key("status"),
        "status_reason_key": value_key("status_reason"),
    })
    spellings = location_spellings(places)
    out = lookup_location(base, spellings, "origin", "origin_key")
    out = lookup_location(out, spellings, "destination", "destination_key")
    return out.select(*FACT_COLUMNS)


def build_gold(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """All six gold tables as lazy frames over one trusted input."""
    spark = trusted.sparkSession
    carriers = dim_carrier(trusted)
    statuses = dim_status(trusted)
    reasons = dim_status_reason(trusted)
    places = dim_location(trusted)
    return {
        "dim_carrier": carriers,
        "dim_status": statuses,
        "dim_status_reason": reasons,
        "dim_location": places,
        "dim_date": dim_date(spark, rules),
        "fact_shipments": fact_shipments(trusted, places, rules),
    }
