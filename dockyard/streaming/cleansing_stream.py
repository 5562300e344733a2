"""Streaming cleansing: keep silver and quarantine current as landed lines arrive.

The same rules as the batch cleansing apply, but rows of one id may arrive in
any order and across micro-batches. Both rankings the rules need, the
earliest row of an id over all rows (quarantine) and its earliest
lifecycle-complete row (staging), are minima over the ordered row, and a
minimum can be taken in parts: each micro-batch stores

- ``row``: every parsed row of the batch (the bronze layer);
- ``all_first`` / ``stage_first``: per id, the batch's earliest row and its
  earliest lifecycle-complete row (a map-side combined aggregation, so a hot
  id costs one partial row per task).

Each batch goes to its own folder with overwrite, so a batch replayed after a
restart replaces its own output (exactly once). Readers merge the stored
partials with one more minimum per id: the stored silver is each valid id's
earliest lifecycle-complete row, the stored quarantine every row that is
flagged or is not its id's earliest row (joined on the unique row key, not
on the id), and the live counts group the stored silver. A row kept earlier
drops out of silver, and moves to quarantine, as soon as a batch holding an
earlier-dated row of its id has been stored. All work is Spark built-ins;
no per-id Python runs. ``compact_partials`` merges the partials of committed
batches into one published snapshot, so a long-running stream's readers do
not merge every batch again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.dates import parse_mixed_date
from dockyard.functions.ids import is_valid_id, normalize_id
from dockyard.functions.text import map_status, needs_date_but_missing, passes_lifecycle, status_code
from dockyard.operators.cleanse import SILVER_COLUMNS, to_money
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.sources.feed import parse_lines
from dockyard.sources.sinks import TableStore, child_names
from dockyard.streaming.sinks import read_batches
from dockyard.streaming.sinks import trigger_options as _trigger

FEED_SCHEMA = "source_file string, line_no bigint, landed_at timestamp, line string"
# Row order of both rankings: dated rows first, then shipment day, landing time, file, line.
ORDER = ["sd_missing", "sd_days", "landed_us", "source_file", "line_no"]
ROW_FIELDS = [
    ("norm_id", "string"), ("source_file", "string"), ("line_no", "bigint"),
    ("landed_us", "bigint"), ("sd_days", "int"), ("sd_missing", "boolean"),
    ("delivery_date", "string"), ("status_code", "string"), ("status_label", "string"),
    ("reason", "string"), ("origin", "string"), ("destination", "string"),
    ("carrier", "string"), ("cost", "double"), ("stage_delivery", "string"),
    ("missing_date", "boolean"), ("invalid_id", "boolean"), ("passes", "boolean"),
]
ROW_NAMES = [n for n, _ in ROW_FIELDS]
EVENT_SCHEMA = "kind string, " + ", ".join(f"{n} {t}" for n, t in ROW_FIELDS)
FIRST_KINDS = ("all_first", "stage_first")


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table (Parquet files under ``source``) as a stream of lines."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def event_inputs(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per bronze row, the values both rankings and both outputs need (all built-ins)."""
    norm = normalize_id(F.col("shipment_id"), rules)
    label = map_status(F.col("status"), rules)
    return bronze.select(
        norm.alias("norm_id"), "source_file", "line_no",
        F.unix_micros("landed_at").alias("landed_us"),
        F.unix_date("shipment_date").alias("sd_days"),
        F.col("shipment_date").isNull().alias("sd_missing"),
        "delivery_date",
        status_code(F.col("status")).alias("status_code"),
        F.trim(label).alias("status_label"),
        F.trim("failure_reason").alias("reason"),
        F.trim("origin").alias("origin"),
        F.trim("destination").alias("destination"),
        F.trim("carrier").alias("carrier"),
        F.col("shipping_cost").alias("cost"),
        F.replace(F.col("delivery_date"), F.lit("/"), F.lit("-")).alias("stage_delivery"),
        needs_date_but_missing(status_code(F.col("status")), F.col("delivery_date"), rules)
        .alias("missing_date"),
        (~is_valid_id(norm, rules)).alias("invalid_id"),
        passes_lifecycle(label, F.col("delivery_date"), rules).alias("passes"),
    )


def _ranked() -> Column:
    """The row as a struct that sorts in ranking order (the id is the grouping key)."""
    rest = [n for n in ROW_NAMES if n not in ORDER and n != "norm_id"]
    return F.struct(*[F.col(n) for n in ORDER + rest])


def _unpack(name: str) -> list[Column]:
    return [F.col("norm_id")] + [F.col(f"{name}.{n}").alias(n) for n in ROW_NAMES if n != "norm_id"]


def batch_events(rows: DataFrame) -> DataFrame:
    """One micro-batch's events: its rows, and per id its earliest and earliest complete row."""
    ranked = _ranked()
    firsts = rows.groupBy("norm_id").agg(
        F.min(ranked).alias("all_first"),
        F.min(F.when(F.col("passes"), ranked)).alias("stage_first"))
    out = rows.select(F.lit("row").alias("kind"), *ROW_NAMES)
    for kind in FIRST_KINDS:
        out = out.unionByName(firsts.where(F.col(kind).isNotNull())
                              .select(F.lit(kind).alias("kind"), *_unpack(kind)))
    return out


def events_writer(path: str):
    """foreachBatch function storing a batch's events under ``path/batch=<id>`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_events(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def start_cleansing_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           rules: Rules = DEFAULT_RULES,
                           max_files_per_trigger: int | None = None, available_now: bool = False):
    """Start the stream; returns the running query (events under ``out_dir/events``).

    Copied lines are stored as they come: the smallest row of an id is the same
    with them, and readers take distinct rows. So no line is ever too late.
    """
    lines = feed_stream(spark, source, max_files_per_trigger).where(F.col("line_no") > 1)
    inputs = event_inputs(parse_lines(lines), rules)
    return (inputs.writeStream.foreachBatch(events_writer(f"{out_dir}/events"))
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**_trigger(available_now)).start())


def _snapshot(spark: SparkSession, out_dir: str) -> tuple[str, int] | None:
    """The published compacted partials: (folder, last batch they cover), if any."""
    store = TableStore(spark, f"{out_dir}/compacted")
    path = store.current_path("firsts") if store.exists("firsts") else None
    return (path, int(path.rsplit("through=", 1)[1])) if path else None


def stored_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored events: rows of every batch, and the partials of batches after any snapshot."""
    live = read_batches(spark, f"{out_dir}/events", EVENT_SCHEMA)
    snapshot = _snapshot(spark, out_dir)
    if snapshot is None:
        return live
    path, through = snapshot
    merged = spark.read.parquet(path).withColumn("batch", F.lit(through))
    return live.where((F.col("kind") == "row") | (F.col("batch") > through)).unionByName(merged)


def merge_firsts(events: DataFrame) -> DataFrame:
    """Per id, the earliest row and earliest lifecycle-complete row among partial events."""
    ranked = _ranked()
    partials = events.where(F.col("kind").isin(*FIRST_KINDS))
    return partials.groupBy("norm_id").agg(
        *[F.min(F.when(F.col("kind") == kind, ranked)).alias(kind) for kind in FIRST_KINDS])


def current_firsts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per id, the earliest row and earliest lifecycle-complete row over all stored batches."""
    return merge_firsts(stored_events(spark, out_dir))


def compact_partials(spark: SparkSession, out_dir: str, through: int | None = None) -> int | None:
    """Merge the per-id partials of batches up to ``through`` into one published snapshot.

    Readers otherwise merge every stored batch's partials on each read; after
    this they read one row per id and kind plus the later batches. Rows stay
    in their batch folders, so the cost is one pass over the partials, not
    over the data. Without ``through``, every batch below the newest stored
    one is merged: Spark starts a batch only after the previous one
    committed, so those can no longer be replayed. Safe to run beside the
    stream; returns the last batch covered, or None when there is nothing to do.
    """
    prefix = "batch="
    stored = sorted(int(name[len(prefix):]) for name in child_names(spark, f"{out_dir}/events")
                    if name.startswith(prefix))
    if through is None:
        through = stored[-2] if len(stored) >= 2 else None
    snapshot = _snapshot(spark, out_dir)
    if through is None or (snapshot is not None and through <= snapshot[1]):
        return None
    merged = merge_firsts(stored_events(spark, out_dir).where(F.col("batch") <= through))
    events = None
    for kind in FIRST_KINDS:
        part = merged.where(F.col(kind).isNotNull()).select(F.lit(kind).alias("kind"), *_unpack(kind))
        events = part if events is None else events.unionByName(part)
    path = f"{out_dir}/compacted/{uuid.uuid4().hex}-through={through}"
    events.write.parquet(path)
    TableStore(spark, f"{out_dir}/compacted").publish("firsts", path)
    return through


def stored_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine dataset kept by the stream, with the landing file and line of each row."""
    rows = stored_events(spark, out_dir).where(F.col("kind") == "row")
    first_keys = current_firsts(spark, out_dir).select(
        F.col("all_first.source_file").alias("source_file"),
        F.col("all_first.line_no").alias("line_no"), F.lit(True).alias("_first"))
    held = rows.join(first_keys, ["source_file", "line_no"], "left").where(
        F.col("missing_date") | F.col("invalid_id") | F.col("_first").isNull())
    return held.select(
        "source_file", "line_no", F.col("norm_id").alias("shipment_id"),
        F.date_from_unix_date("sd_days").alias("shipment_date"), "delivery_date",
        F.col("status_code").alias("status"), F.col("reason").alias("failure_reason"),
        "origin", "destination", "carrier", F.col("cost").alias("shipping_cost")
    ).distinct()  # copied lines are stored as often as they landed


def stored_silver(spark: SparkSession, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The silver table kept by the stream: each valid id's earliest lifecycle-complete row."""
    kept = current_firsts(spark, out_dir).where(
        F.col("stage_first").isNotNull() & ~F.col("stage_first.invalid_id")).select(*_unpack("stage_first"))
    delivery = parse_mixed_date(F.col("stage_delivery"))
    return kept.select(
        F.col("norm_id").alias("shipment_id"),
        F.date_from_unix_date("sd_days").alias("shipment_date"),
        delivery.alias("delivery_date"),
        F.col("status_label").alias("status"), F.col("reason").alias("status_reason"),
        "origin", "destination", "carrier",
        to_money(F.col("cost"), rules).alias("shipping_cost"),
        F.date_from_unix_date("sd_days").alias("created_at"),
        delivery.alias("updated_at"),
    ).select(*SILVER_COLUMNS)


def stored_carrier_status_counts(spark: SparkSession, out_dir: str,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live silver counts per carrier and status over the batches stored so far."""
    silver = stored_silver(spark, out_dir, rules)
    return silver.groupBy("carrier", "status").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("shipping_cost").cast("decimal(17,2)").alias("cost"))
