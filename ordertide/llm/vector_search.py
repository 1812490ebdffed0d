"""Exact search for the vectors with the largest inner products.

Vectors are packed into blocks that hold one row per dimension, and every
block of queries meets every block of vectors once.  For each query the inner
products grow by a few dimensions at a time.  The length of what is left of
both vectors bounds what the other dimensions can still add (Cauchy-Schwarz),
so candidates that can no longer reach the best k are dropped, and the columns
of those that can are moved together before the next dimensions.

A pair of blocks returns k rows per query.  Blocks have a fixed size, so more
vectors make more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.inner_products import (EXACT, QUERY_BLOCK, VECTOR_BLOCK, blocks_for, column_of, inner_products,
                                          largest, pairs_of_blocks, scaled_vectors)
from ordertide.llm.tables import read_corpus

DIMENSIONS_AT_ONCE = 16


def best_matches(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row the ids and scores of its ``k`` best vectors, itself left out.

    ``vectors`` has one row per dimension; both hold whole numbers as doubles,
    small enough that their inner products are exact.  Ties go to the smaller id.
    """
    size = len(vectors)
    steps = [*range(0, size, DIMENSIONS_AT_ONCE), size]

    def rest(x: np.ndarray) -> list[np.ndarray]:
        energy = np.concatenate([np.cumsum(x[::-1] ** 2, 0)[::-1], np.zeros((1, x.shape[1]))])
        return [np.sqrt(energy[s]) for s in steps]

    vector_rest, query_rest = rest(vectors), rest(queries.T)
    begun = queries[:, :steps[1]] @ vectors[:steps[1]]
    for row, query in enumerate(queries):
        left, part, columns = np.arange(len(ids)), begun[row], vectors
        part[ids == query_ids[row]] = -np.inf
        for step, (begin, end) in enumerate(zip(steps, steps[1:]), 1):
            if begin:
                part = part + query[begin:end] @ columns[begin:end]
            if end == size or len(left) <= k:
                continue
            open_ = query_rest[step][row] * vector_rest[step][left] * (1 + 1e-9)
            floor = np.partition(part - open_, len(left) - k)[len(left) - k]
            stays = part + open_ >= floor - 1e-9 * abs(floor) if np.isfinite(floor) else part > -np.inf
            # Moving columns together costs about as much as going on with a few too many.
            if 2 * np.count_nonzero(stays) < len(left):
                left, part, columns = left[stays], part[stays], columns[:, stays]
        left, part = left[part > -np.inf], part[part > -np.inf]
        if len(left) > k:
            good = part >= np.partition(part, len(left) - k)[len(left) - k]
            left, part = left[good], part[good]
        best = np.lexsort((ids[left], -part))[:k]
        yield row, ids[left[best]], part[best].astype(np.int64)


def block_matches(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``best_matches`` for rows of any size; a query can come twice, with ``k`` of its matches each time.

    Vectors and queries with components too large for exact doubles are compared on their own.
    """
    size = largest(vectors)
    limit = np.sqrt(EXACT / vectors.shape[1])
    small, small_query = size < limit, largest(queries) < limit
    if small.any() and small_query.any():
        rows = np.flatnonzero(small_query)
        for row, found, score in best_matches(queries[rows], np.ascontiguousarray(vectors[small].T), query_ids[rows],
                                              ids[small], k):
            yield rows[row], found, score
    for row in range(len(queries)):
        others = np.flatnonzero((~small | ~small_query[row]) & (ids != query_ids[row]))
        if len(others):
            score = inner_products(vectors[others], size[others], queries[row])
            best = np.lexsort((ids[others], -score))[:k]
            yield row, ids[others[best]], score[best]


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of every query among all vectors but itself.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Components become
    ``floor(scale * x)``; the score is their inner product, and one that does not
    fit 64 bits is an error.  Returns ``query_id, rank, vec_id, score``, ties to
    the smaller id.  A vector that is NULL or empty, or holds a NULL, NaN or
    infinity, neither asks nor matches, nor does one without an id; vectors match
    only those of their own length.  Repeated rows match once for each row, and a
    query row that is repeated gives its matches once.
    """
    whole = scaled_vectors(vectors, scale, F.coalesce(is_query, F.lit(False)).alias("asks"))
    queries = whole.where("asks").dropDuplicates(["vec_id"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, block in zip(batch.column("queries"), batch.column("vectors")):
                query_ids = column_of(asking, "vec_id")
                found = [(np.full(len(ids), query_ids[row]), ids, score) for row, ids, score in block_matches(
                    column_of(asking, "scaled"), column_of(block, "scaled"), query_ids, column_of(block, "vec_id"), k)]
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip(
                        ("query_id", "vec_id", "score"), (np.concatenate(c) for c in zip(*found)))))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs_of_blocks(queries, whole, blocks_for(queries.count(), QUERY_BLOCK), blocks_for(whole.count(), VECTOR_BLOCK))
            .mapInArrow(match, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return search(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
