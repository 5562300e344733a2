"""Gold tables and marts under names in a schema, for analysts in any session.

The tables are written to new folders first and then take their names, so a reader
finds either the old or the new rows. The marts are views over these names and follow
the tables when they are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.plans.gold import GOLD_TABLES, store_gold_tables
from dockyard.rules import DEFAULT_RULES, Rules
from dockyard.sources import tables
from dockyard.sources.sinks import TableStore

DEFAULT_SCHEMA = "default"
#: Folder of the published tables' files in that of their schema.
FILES = "published_gold"

# Marts over the named tables; {schema}, {failed} and {delivered} are filled in.
MART_VIEWS = {
    "carrier_failure_summary": """
        SELECT carrier, total_shipments_by_carrier, failed_shipments, failed_shipping_cost_by_carrier,
               CAST(CAST((20000 * failed_shipments + total_shipments_by_carrier)
                         DIV (2 * total_shipments_by_carrier) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
                   AS failure_rate_by_carrier
        FROM (SELECT carrier, count(*) AS total_shipments_by_carrier,
                     count_if(status = {failed}) AS failed_shipments,
                     sum(CASE WHEN status = {failed} THEN shipping_cost END) AS failed_shipping_cost_by_carrier
              FROM {schema}.fact_shipments
              JOIN {schema}.dim_status USING (status_key)
              JOIN {schema}.dim_carrier USING (carrier_key)
              GROUP BY carrier)""",
    "shipment_performance": """
        SELECT d.month, d.month_name, carrier, count(*) AS total_shipments,
               count_if(status = {failed}) AS failed_shipments,
               count_if(status = {delivered}) AS delivered_shipments,
               sum(CASE WHEN status = {failed} THEN shipping_cost END) AS failed_shipping_cost,
               sum(CASE WHEN status = {delivered} THEN shipping_cost END) AS successful_shipping_cost
        FROM {schema}.fact_shipments f
        JOIN {schema}.dim_date d ON f.shipment_date_key = d.date_key
        JOIN {schema}.dim_status USING (status_key)
        JOIN {schema}.dim_carrier USING (carrier_key)
        GROUP BY d.month, d.month_name, carrier""",
}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the catalog name ``name`` (quoted) stand for the Parquet files at ``path``.

    A name that already stands for files with the same columns only moves to the new
    ones, in one step of the catalog. The files it stood for stay.
    """
    new = spark.read.parquet(path)
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == new.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {text_literal(path)}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {text_literal(path)}")


def publish_gold(spark: SparkSession, trusted: DataFrame, schema: str | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the six gold tables and both marts in ``schema``; one row per object.

    Outer spaces of the name are ignored; without a name the default schema is used. A schema that
    doesn't exist is created. Publishing again replaces every object. Sessions that have read a
    table before see its new rows after ``REFRESH TABLE``.
    """
    schema_name = (schema or "").strip() or DEFAULT_SCHEMA
    inside = quoted(schema_name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {inside}")
    store = TableStore(spark, f"{spark.catalog.getDatabase(inside).locationUri}/{FILES}")
    store_gold_tables(store, trusted, rules)
    for table in GOLD_TABLES:
        name_table(spark, f"{inside}.{table}", store.current_path(table))
    for view, text in MART_VIEWS.items():
        query = text.format(schema=inside, failed=text_literal(rules.failed_label),
                            delivered=text_literal(rules.delivered_label))
        spark.sql(f"CREATE OR REPLACE VIEW {inside}.{view} AS {query}")
    counts = [spark.table(f"{inside}.{name}").agg(F.count("*").alias("rows")).select(
        F.lit(schema_name).alias("schema_name"), F.lit(name).alias("object_name"),
        F.lit("view" if name in MART_VIEWS else "table").alias("object_type"), "rows")
        for name in [*GOLD_TABLES, *MART_VIEWS]]
    published = counts[0]
    for count in counts[1:]:
        published = published.unionByName(count)
    return published


def publish_gold_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tables and marts of the trusted table under their names in the default schema."""
    return publish_gold(spark, tables.trusted(spark, data_dir))
