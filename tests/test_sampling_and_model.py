"""Exact, repeatable sampling; SMOTE invariants; the forest and its storage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.operators import sampling

FEATS = ["a", "b"]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20), round(rng.random() * 30, 2), int(rng.random() < 0.3)) for i in range(300)]
    rows += [rows[0], rows[0], rows[1]]  # repeated rows
    return spark.createDataFrame(rows, "user_id long, a long, b double, churn int")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_split_has_exact_class_quotas(labelled):
    split = sampling.stratified_split(labelled, "churn", 0.25, 42)
    n = labelled.count()
    per_class = {r.churn: r["count"] for r in labelled.groupBy("churn").count().collect()}
    test = {r.churn: r["count"] for r in split.where("split = 'test'").groupBy("churn").count().collect()}
    total = math.ceil(0.25 * n)
    assert sum(test.values()) == total
    for c, n_c in per_class.items():
        assert math.floor(total * n_c / n) <= test[c] <= math.floor(total * n_c / n) + 1
    assert split.count() == n


def test_split_does_not_depend_on_partitioning(labelled):
    a = sampling.stratified_split(labelled, "churn", 0.25, 42)
    b = sampling.stratified_split(labelled.repartition(7), "churn", 0.25, 42)
    assert _sorted(a) == _sorted(b)
    c = sampling.stratified_split(labelled, "churn", 0.25, 43)
    assert _sorted(a) != _sorted(c)


def test_cap_sample_is_exact_and_repeatable(labelled):
    capped = sampling.cap_sample(labelled, 50, 42)
    assert capped.count() == 50
    assert _sorted(capped) == _sorted(sampling.cap_sample(labelled.repartition(5), 50, 42))
    assert sampling.cap_sample(labelled, 10_000, 42).count() == labelled.count()
    everything = labelled.groupBy(*labelled.columns).count()
    assert capped.join(everything, labelled.columns, "left_anti").count() == 0
