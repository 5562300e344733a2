"""Landed CSV lines to typed bronze records.

The landing table holds one row per line of each landed CSV file (header lines
included, some lines copied verbatim, some files cut off mid-record). Bronze is
every data line once, split into the nine header fields with quotes removed and
spaces kept, plus where and when it landed. Lines that do not split into nine
fields, or end inside an open quote, are kept apart as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions import csv_line
from dockyard.functions.dates import iso_date
from dockyard.rules import FEED_FIELDS

ROW_KEY = ["source_file", "line_no"]
LANDING_COLUMNS = ["source_file", "line_no", "landed_at"]
BRONZE_COLUMNS = LANDING_COLUMNS + list(FEED_FIELDS)
_RECORD_TYPES = [("source_file", "string"), ("line_no", "bigint"), ("landed_at", "timestamp")] + [
    (name, "date" if name == "shipment_date" else "double" if name == "shipping_cost" else "string")
    for name in FEED_FIELDS]


def data_lines(feed: DataFrame) -> DataFrame:
    """Data lines (line 1 is the header), each (source_file, line_no) once.

    Copies of a line are equal in every column, so a keys-only distinct is
    exact; it runs as a hash aggregation, combined map-side, so a line copied
    many times never reaches one task as a whole.
    """
    return feed.where(F.col("line_no") > 1).select(*LANDING_COLUMNS, "line").distinct()


#: Cost text that counts as a number. A cast alone would also take "10d" and "NaN".
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


#: How a file's header names its columns: in the agreed order, in another one, or not as expected.
AGREED, REORDERED, REFUSED = "agreed", "reordered", "refused"


def header_layout(header: Column) -> Column:
    """``layout`` of a header line, and ``places``: where it has each of the nine fields, from 0.

    A header must name the nine fields, each once and spelt exactly so. Any other one, and null,
    is refused.
    """
    fields = csv_line.raw_fields(header)
    names = csv_line.unquote_all(fields)
    places = F.array(*[F.coalesce(F.array_position(names, name), F.lit(0)).cast("int") - 1 for name in FEED_FIELDS])
    complete = csv_line.is_well_formed(fields, len(FEED_FIELDS)) & (F.array_min(places) >= 0)
    in_order = places == F.array(*[F.lit(i) for i in range(len(FEED_FIELDS))])
    layout = F.when(complete & in_order, AGREED).when(complete, REORDERED).otherwise(REFUSED)
    return F.struct(layout.alias("layout"), places.alias("places"))


def _typed(fields: Column, places: Column | None = None) -> list[Column]:
    """Bronze types of the nine fields: ISO shipment date, numeric cost, the rest text."""
    values = {name: csv_line.unquote(F.get(fields, F.lit(i) if places is None else F.coalesce(F.get(places, F.lit(i)), F.lit(i))))
              for i, name in enumerate(FEED_FIELDS)}
    out = []
    for name in FEED_FIELDS:
        value = values[name]
        if name == "shipment_date":
            value = iso_date(value)
        elif name == "shipping_cost":
            value = F.when(value.rlike(NUMBER), value.try_cast("double"))
        out.append(value.alias(name))
    return out


def parse_lines(lines: DataFrame, places: Column | None = None) -> DataFrame:
    """Well-formed lines of a de-duplicated line set as typed bronze rows.

    ``places`` says where each line has the nine fields; without it, or where it is null, they
    stand in the agreed order.

    Each line yields zero or one record through a generator: the split is
    computed once in the projection below it, and later filters on record
    fields cannot be pushed below a generator, so they never re-run the split.
    """
    split = lines.select(*LANDING_COLUMNS, csv_line.raw_fields(F.col("line")).alias("_fields"),
                         *([] if places is None else [places.alias("_places")]))
    record = F.struct(*[F.col(c) for c in LANDING_COLUMNS],
                      *_typed(F.col("_fields"), None if places is None else F.col("_places")))
    ok = csv_line.is_well_formed(F.col("_fields"), len(FEED_FIELDS))
    none = F.array().cast("array<struct<" + ",".join(f"{c}:{t}" for c, t in _RECORD_TYPES) + ">>")
    return split.select(F.inline(F.when(ok, F.array(record)).otherwise(none)))


def bronze(feed: DataFrame) -> DataFrame:
    """Typed bronze records of the landing table, one per landed data line."""
    return parse_lines(data_lines(feed))


def file_layouts(feed: DataFrame) -> DataFrame:
    """source_file, ``layout`` and ``places`` of each landed file, read from its line 1."""
    headers = feed.groupBy("source_file").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    return headers.select("source_file", header_layout(F.col("header")).alias("h")).select("source_file", "h.*")


def by_header(feed: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze records of the accepted files, each read by its own header, and the lines of refused ones.

    Only files out of the agreed order are looked up, so the join stays small.
    """
    unusual = layouts.where(F.col("layout") != AGREED)
    lines = data_lines(feed).join(unusual, "source_file", "left")
    refused = F.coalesce(F.col("layout") == REFUSED, F.lit(False))
    return parse_lines(lines.where(~refused), F.col("places")), lines.where(refused).select(*LANDING_COLUMNS, "line")


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Data lines that do not split into nine fields or end in an open quote."""
    return malformed_of(data_lines(feed))


def malformed_of(lines: DataFrame) -> DataFrame:
    """The lines of a de-duplicated line set that are not nine-field records."""
    split = lines.select(*LANDING_COLUMNS, "line",
                                    csv_line.raw_fields(F.col("line")).alias("_fields"))
    bad = F.struct(*[F.col(c) for c in LANDING_COLUMNS], F.col("line"),
                   csv_line.field_count(F.col("_fields")).cast("int").alias("field_count"))
    ok = csv_line.is_well_formed(F.col("_fields"), len(FEED_FIELDS))
    return split.select(F.inline(F.when(~ok, F.array(bad)).otherwise(F.array().cast(
        "array<struct<source_file:string,line_no:bigint,landed_at:timestamp,line:string,"
        "field_count:int>>"))))


def with_line_shape(lines: DataFrame) -> DataFrame:
    """Adds ``well_formed`` to a set of lines."""
    split = lines.withColumn("_fields", csv_line.raw_fields(F.col("line")))
    return split.withColumn(
        "well_formed", csv_line.is_well_formed(F.col("_fields"), len(FEED_FIELDS))
    ).drop("_fields")


def split_line_shape(feed: DataFrame) -> DataFrame:
    """Distinct data lines with ``well_formed``."""
    return with_line_shape(data_lines(feed))
