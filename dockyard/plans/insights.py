"""Predictive jobs over the trusted table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators import insights
from dockyard.session import fresh_dir
from dockyard.sources import tables


def train_and_store_model(spark: SparkSession, trusted: DataFrame, model_dir: str) -> DataFrame:
    """Fit the failure model, store it with its training row count, score held-out rows."""
    model, train, held = insights.train_failure_model(trusted)
    model.write().overwrite().save(f"{model_dir}/model")
    spark.createDataFrame([(train.count(),)], "training_rows bigint").write.mode(
        "overwrite").parquet(f"{model_dir}/training")
    return insights.score_failures(model, held)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_store_model(spark, tables.trusted(spark, data_dir),
                                 fresh_dir(spark, "failure_risk_model"))


def failure_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.failure_rate_forecast(tables.trusted(spark, data_dir))


def shipping_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.shipping_cost_anomalies(tables.trusted(spark, data_dir))
