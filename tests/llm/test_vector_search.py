"""Exact vector search where blocks, sizes and ties are awkward."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import inner_products, vector_search


def test_large_components_keep_exact_scores_and_ranks(spark):
    rows = [(0, [300000.0, 1.0]), (1, [300000.0, 0.0]), (2, [400000.0, 0.0]), (3, [350000.0, 0.0])]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [
        (i, 256**2 * 300000 * first) for i, first in [(2, 400000), (3, 350000), (1, 300000)]]


@pytest.mark.parametrize("blocks", [(512, 8192), (3, 20)])
def test_search_equals_whole_number_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", blocks[1])
    rng = np.random.default_rng(7)
    scale = rng.choice([0.1, 1, 1, 1, 1e5, 3e6], 150)
    rows = [(i, [float(x) for x in size * np.round(rng.normal(size=40), 1)]) for i, size in enumerate(scale)]
    rows += [(200 + i, rows[9][1]) for i in range(8)] + [rows[10], rows[10], rows[11]]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    expected = []
    for query, v in dict(whole).items():
        if query % 10 == 0:
            ranked = sorted((-sum(map(int.__mul__, v, w)), i) for i, w in whole if i != query)[:5]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert sorted(map(tuple, vector_search.search(vectors, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)
    assert vector_search.search(vectors.where("false"), F.col("vec_id") % 10 == 0).isEmpty()


def test_tasks_follow_the_pairs_of_blocks(spark):
    rows = spark.range(40).select(F.col("id").alias("vec_id"), F.lit(2).alias("length"), F.array(F.lit(1.0), F.lit(2.0)).alias("scaled"))
    pairs = inner_products.pairs_of_blocks(rows, rows, 3, 5)
    assert pairs.count() == 15 and pairs.rdd.getNumPartitions() == 15
