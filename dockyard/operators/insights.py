"""Predictive views over the trusted table: failure risk, failure-rate forecast
and cost anomalies. All run as Spark jobs (Spark ML for the model, grouped
aggregations for the statistics)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.rates import rate_percent
from dockyard.operators.marts import count_where
from dockyard.rules import DEFAULT_RULES, Rules

CATEGORICAL = ["carrier", "origin", "destination", "lane", "month_txt", "weekday_txt"]


def outcome_rows(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Delivered-or-failed shipments with a 0/1 failure label and model inputs only."""
    rows = trusted.where(F.col("status").isin(rules.delivered_label, rules.failed_label))
    filled = {c: F.coalesce(F.col(c), F.lit("<none>")) for c in ("carrier", "origin", "destination")}
    return rows.select(
        "shipment_id",
        (F.col("status") == rules.failed_label).cast("int").alias("label"),
        *[v.alias(k) for k, v in filled.items()],
        F.concat_ws(" > ", filled["carrier"], filled["destination"]).alias("lane"),
        F.coalesce(F.month("shipment_date").cast("string"), F.lit("<none>")).alias("month_txt"),
        F.coalesce(F.dayofweek("shipment_date").cast("string"), F.lit("<none>")).alias("weekday_txt"),
        F.coalesce(F.col("shipping_cost").cast("double"), F.lit(0.0)).alias("cost"),
    )


def is_held_out(shipment_id: Column, modulus: int = 5) -> Column:
    """Evaluation split: the id's digits read as a number divisible by ``modulus``."""
    digits = F.regexp_replace(shipment_id, r"[^0-9]", "")
    number = F.when(digits != "", digits.cast("decimal(38,0)"))
    return F.coalesce(F.pmod(number, F.lit(modulus)) == 0, F.lit(False))


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["cost"],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_failure_model(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the training split; returns (model, training rows, held-out rows)."""
    rows = outcome_rows(trusted, rules).withColumn("_held", is_held_out(F.col("shipment_id")))
    train = rows.where(~F.col("_held")).drop("_held")
    held = rows.where(F.col("_held")).drop("_held")
    return risk_pipeline().fit(train), train, held


def score_failures(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """shipment_id, label and the predicted failure probability."""
    scored = model.transform(rows)
    return scored.select("shipment_id", "label",
                         vector_to_array("probability")[1].alias("failure_probability"))


def failure_rate_forecast(trusted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Next month's failure rate per carrier from a least-squares trend over its months.

    The series per carrier is (month index, monthly rate); slope and intercept
    come from sums in one aggregation, and the forecast is clamped to 0..100.
    """
    rows = trusted.where(F.col("carrier").isNotNull() & F.col("shipment_date").isNotNull())
    monthly = rows.groupBy("carrier", F.year("shipment_date").alias("y"),
                           F.month("shipment_date").alias("m")).agg(
        F.count(F.lit(1)).alias("_n"), count_where(F.col("status") == rules.failed_label).alias("_f"))
    series = monthly.select("carrier", (F.col("y") * 12 + F.col("m") - 1).alias("t"),
                            rate_percent(F.col("_f"), F.col("_n")).cast("double").alias("r"))
    fit = series.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("history_months"), F.max("t").alias("_last"),
        F.max_by("r", "t").alias("last_rate"),
        F.avg("t").alias("_mt"), F.avg("r").alias("_mr"),
        F.covar_pop("t", "r").alias("_c"), F.var_pop("t").alias("_v"))
    slope = F.when(F.col("_v") > 0, F.col("_c") / F.col("_v")).otherwise(F.lit(0.0))
    nxt = F.col("_last") + 1
    forecast = F.col("_mr") + slope * (nxt - F.col("_mt"))
    return fit.select(
        "carrier", (F.floor(nxt / 12)).cast("int").alias("forecast_year"),
        (F.pmod(nxt, F.lit(12)) + 1).cast("int").alias("forecast_month"),
        "history_months", "last_rate", slope.alias("trend_per_month"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0)).alias("forecast_rate"))


def shipping_cost_anomalies(trusted: DataFrame, min_group: int = 5,
                            threshold: float = 3.0) -> DataFrame:
    """Every priced shipment scored against its carrier, lane and shipment month.

    ``z_score`` is the distance from the group mean in sample standard
    deviations; ``is_anomaly`` marks |z| >= ``threshold`` in groups of at
    least ``min_group`` shipments. Group statistics are one aggregation joined
    back on the group key.
    """
    keys = ["carrier", "origin", "destination", "year", "month"]
    rows = trusted.where(F.col("shipping_cost").isNotNull()).select(
        "shipment_id", "carrier", "origin", "destination",
        F.year("shipment_date").alias("year"), F.month("shipment_date").alias("month"),
        F.col("shipping_cost").cast("double").alias("cost"), "shipping_cost")
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_size"), F.avg("cost").alias("group_mean"),
        F.stddev_samp("cost").alias("group_sd"))
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(stats[k])
        cond = c if cond is None else cond & c
    joined = rows.join(stats, cond).select(rows["*"], "group_size", "group_mean", "group_sd")
    z = F.when(F.col("group_sd") > 0, (F.col("cost") - F.col("group_mean")) / F.col("group_sd"))
    return joined.select(
        "shipment_id", "carrier", "origin", "destination", "year", "month", "shipping_cost",
        "group_size", "group_mean", "group_sd", z.alias("z_score"),
        F.coalesce((F.abs(z) >= threshold) & (F.col("group_size") >= min_group), F.lit(False))
        .alias("is_anomaly"))
