"""Hard negatives and exact inner products against brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import hard_negatives
from ordertide.llm.inner_products import inner_products, largest

SCHEMA = "vec_id long, label int, embedding array<double>, score string, rank string"


def brute_force(rows):
    usable = [(r[0], r[1], [math.floor(256 * x) for x in r[2]]) for r in rows if r[0] is not None and r[1] is not None
              and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    for anchor, label, query in {a[0]: a for a in usable if a[0] % 5 == 0}.values():
        ranked = sorted((-sum(map(int.__mul__, query, v)), i, other) for i, other, v in usable
                        if i != anchor and len(v) == len(query))
        for s, positive, _ in {r: 1 for r in [r for r in ranked if r[2] == label][:5]}:
            hard = [(i, -n) for n, i, other in ranked if other != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
            yield from ((anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(hard, 1))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(3, 6))
    made = [(i, int(label), [float(x) for x in np.round(centre[rng.integers(3)] + 0.4 * rng.normal(size=6), 1)], "", "")
            for i, label in enumerate(rng.integers(0, 4, 300))]
    vector = made[10][2]
    # Ties, repeated rows, huge components, another length, and rows that take no part.
    made += [(400 + i, i % 4, vector, "", "") for i in range(12)] + [made[11], made[10], made[10]]
    made += [(500, 1, [3e5 * x for x in vector], "", ""), (501, 2, [-4e6 * x for x in vector], "", "")]
    made += [(600 + i, i % 2, [1.0, 0.1 * i], "", "") for i in range(9)]
    return made + [(700, None, vector, "", ""), (705, 1, None, "", ""), (710, 1, [], "", ""), (None, 1, vector, "", ""),
                   (715, 1, [*vector[:5], math.nan], "", ""), (720, 1, [*vector[:5], None], "", ""),
                   (725, 1, [*vector[:5], math.inf], "", "")]


@pytest.mark.parametrize("sizes", [(512, 8192, 128), (16, 50, 4)])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, sizes):
    for name, size in zip(("QUERY_BLOCK", "VECTOR_BLOCK"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    monkeypatch.setattr(hard_negatives.tiles, "__defaults__", (sizes[2],))
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows))
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_tree_leaves_out_boxes_that_cannot_hold_a_match():
    rng = np.random.default_rng(4)
    data = np.floor(100 * rng.normal(size=(4000, 2)))
    tree = hard_negatives.BoxTree(data, np.zeros(4000, np.int64), np.arange(4000))
    query, visited = np.array([3.0, 1.0]), []
    below, above = tree.intervals(query[None])

    def scores_of(leaf):
        visited.append(leaf)
        return (tree.vectors[tree.first[leaf]:tree.last[leaf]] @ query).astype(np.int64)

    ids, scores = tree.best(scores_of, (below[0], above[0]), np.ones(len(tree.low), bool), -1, 5)
    truth = data @ query
    order = np.lexsort((np.arange(4000), -truth))[:5]
    assert ids.tolist() == order.tolist() and scores.tolist() == truth[order].tolist()
    assert len(visited) < tree.n_leaves / 3


def test_inner_products_are_exact_or_fail():
    vectors = np.array([[2.0**40, 3.0], [2.0, 5.0], [-2.0**61, 2.0**62]])
    query = np.array([2.0**20 + 1, 1.0])
    with pytest.raises(OverflowError):
        inner_products(vectors, largest(vectors), query)
    assert inner_products(vectors[:2], largest(vectors[:2]), query).tolist() == [2**60 + 2**40 + 3, 2**21 + 7]
