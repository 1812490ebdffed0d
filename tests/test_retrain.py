"""Retraining promotes over a weak or missing champion and leaves a strong one in place."""

import datetime
import json

import numpy as np
import pytest
from ordertide.plans.modeling import TrainingSettings, retrain_and_promote_at


@pytest.fixture(scope="module")
def dataset(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        gaps = rng.integers(2, 40)
        mean = float(rng.random() * 30)
        rows.append((i, int(gaps), round(mean, 2), round(float(rng.random() * 8), 2),
                     round(mean + 5, 2), round(max(mean - 5, 0.0), 2), int(mean > 18)))
    schema = "user_id long, n_gaps long, gap_mean double, gap_std double, gap_max double, gap_min double, churn int"
    return spark.createDataFrame(rows, schema)


def _registry(spark, records):
    rows = [(i + 1, datetime.datetime(2026, 1, i + 1), "warehouse", json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "version_id long, saved_at timestamp, source string, metrics string")


SMALL = TrainingSettings(num_trees=8, max_depth=4)


def test_strong_champion_stays(spark, tmp_path, dataset):
    root = str(tmp_path)
    out = retrain_and_promote_at(spark, dataset, _registry(spark, [{"auc": 0.999}]), root, settings=SMALL).first()
    assert out.decision == "rejected" and out.auc_champion == 0.999
    assert not (tmp_path / "models" / "churn").exists()
    log = spark.read.option("header", True).csv(f"{root}/models/decision_log").collect()
    assert len(log) == 1 and log[0].decision == "rejected" and log[0].auc_champion == "0.9990"
