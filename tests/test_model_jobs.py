"""Model jobs end to end with small forests, each against a direct computation."""

import functools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.operators import metrics, scoring
from ordertide.operators.features import FEATURES
from ordertide.plans import modeling, warehouse


def probabilities(model, rows):
    typed = rows.withColumns({c: F.col(c).cast("double") for c in FEATURES})
    return scoring.churn_probability(model, typed)


def test_feature_matrix_holds_the_dataset(spark, small_dir):
    rows = warehouse.churn_dataset(spark, small_dir).collect()
    found = modeling.feature_matrix(spark, small_dir).collect()
    assert sorted((r.user_id, *r.features, r.label) for r in found) == sorted(
        (r.user_id, *[float(r[c]) for c in FEATURES], r.churn) for r in rows)
    assert metrics.roc_auc(modeling.feature_matrix(spark, small_dir).select(
        F.col("features")[1].alias("score"), "label")).first()["auc"] is not None
