"""Thresholds, feature losses and row numbers against direct computation."""

import random

import numpy as np
from pyspark.sql import functions as F

from ordertide.operators import metrics, sampling
from ordertide.operators.features import customer_features


def test_thresholds_match_a_loop(spark):
    draw = random.Random(2)
    rows = [(draw.randint(0, 12) / 12, draw.randint(0, 1)) for _ in range(150)]
    found = metrics.threshold_tradeoff(spark.createDataFrame(rows, "score double, label int")).collect()
    assert sorted(r.threshold for r in found) == sorted({s for s, _ in rows})
    for r in found:
        flagged = [y for s, y in rows if s >= r.threshold]
        assert (r.flagged, r.caught) == (len(flagged), sum(flagged))
        assert r.precision == sum(flagged) / len(flagged) and r.recall == sum(flagged) / sum(y for _, y in rows)
    alone = metrics.threshold_tradeoff(spark.createDataFrame([(0.5, 0)], "score double, label int")).first()
    assert alone.recall is None and alone.flagged == 1


def test_rows_are_numbered_once_each(spark):
    df = spark.createDataFrame([(i % 40,) for i in range(300)] + [(None,)] * 5, "a int")
    numbered = sampling.number_rows(df, 42)
    rows = sorted((r.position, r.a) for r in numbered.collect())
    assert [p for p, _ in rows] == list(range(305))
    assert rows == sorted((r.position, r.a) for r in sampling.number_rows(df.repartition(6), 42).collect())


def test_current_features_include_the_latest_order(spark):
    orders = spark.createDataFrame([(1, 1, None), (1, 2, 4.0), (1, 3, 9.0), (2, 1, None), (2, 2, 3.0), (None, 1, 5.0)],
                                   "user_id long, order_number int, gap double")
    orders = orders.select("user_id", "order_number", F.col("gap").cast("decimal(18,6)").alias("days_since_prior_order"))
    assert [tuple(r) for r in customer_features(orders).collect()] == [(1, 2, 6.5, 2.5, 9.0, 4.0)]
