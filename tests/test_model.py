"""Failure-risk model: held-out rows only, probabilities in range, useful ranking."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from dockyard.operators import insights
from dockyard.sources import tables


def test_held_out_scores_rank_failures(spark, data_root):
    trusted = tables.trusted(spark, os.path.join(data_root, "sf0.1"))
    model, train, held = insights.train_failure_model(trusted)
    scored = insights.score_failures(model, held).cache()
    assert train.join(held, "shipment_id").count() == 0
    n = scored.count()
    assert n >= 2000
    assert scored.where("failure_probability < 0 or failure_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.60, auc
