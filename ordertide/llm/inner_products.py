"""Exact inner products of vectors whose components are scaled to whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Doubles hold every whole number below this one.
EXACT = float(1 << 53)

#: Queries and vectors of one block, and the most tasks that pairs of blocks are dealt to.
QUERY_BLOCK, VECTOR_BLOCK = 512, 8192
MOST_TASKS = 10_000


def scaled_vectors(vectors: DataFrame, scale: int, *more: Column) -> DataFrame:
    """``vec_id, length, scaled`` and ``more`` of every usable vector.

    ``scaled`` holds ``floor(scale * x)`` per component, as doubles.  A vector that
    is NULL or empty, or holds a NULL, NaN or infinity, is left out.
    """
    def whole(x: Column) -> Column:
        product = x.cast("double") * scale
        return F.when(F.abs(product) < EXACT, F.floor(product).cast("double")).otherwise(product)

    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null and embedding is not null and size(embedding) > 0").where(usable)
            .select("vec_id", F.size("embedding").alias("length"), F.transform("embedding", whole).alias("scaled"),
                    *more))


def largest(vectors: np.ndarray) -> np.ndarray:
    """The largest absolute component of each row."""
    return np.abs(vectors).max(1, initial=0)


def inner_products(vectors: np.ndarray, size: np.ndarray, query: np.ndarray) -> np.ndarray:
    """64-bit inner products of one query with all rows, of which ``size`` are the largest components.

    Rows whose sums could exceed what doubles hold exactly are summed as whole
    numbers of any length.  A result beyond 64 bits is an ``OverflowError``.
    """
    inexact = size * np.abs(query).max(initial=0) * len(query) >= EXACT
    if not inexact.any():
        return (vectors @ query).astype(np.int64)
    out = np.zeros(len(vectors), np.int64)
    out[~inexact] = vectors[~inexact] @ query
    factors = [int(x) for x in query]
    for row in np.flatnonzero(inexact):
        total = sum(int(x) * y for x, y in zip(vectors[row], factors))
        if not -(1 << 63) <= total < 1 << 63:
            raise OverflowError(f"an inner product of {total} does not fit 64 bits")
        out[row] = total
    return out


def pairs_of_blocks(queries: DataFrame, vectors: DataFrame, query_blocks: int, vector_blocks: int) -> DataFrame:
    """Every block of ``queries`` beside every block of ``vectors`` of the same ``length``, one pair per row.

    ``queries`` and ``vectors`` are lists of the rows' columns.  Each pair is dealt
    to a task of its own as far as ``MOST_TASKS`` allows: the blocks are small,
    the work on them is not.
    """
    pair = ["length", "query_block", "vector_block"]

    def dealt(rows: DataFrame, name: str, own: int, other_name: str, other: int) -> DataFrame:
        return (rows.groupBy("length", F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(f"{name}_block"))
                .agg(F.collect_list(F.struct(*[c for c in rows.columns if c != "length"])).alias(name))
                .withColumn(f"{other_name}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))
                .repartition(min(query_blocks * vector_blocks, MOST_TASKS), *pair))

    asked = dealt(queries, "query", query_blocks, "vector", vector_blocks)
    return (asked.join(dealt(vectors, "vector", vector_blocks, "query", query_blocks), pair)
            .select(F.col("query").alias("queries"), F.col("vector").alias("vectors")))


def blocks_for(rows: int, size: int) -> int:
    """How many blocks hold that many rows."""
    return -(-rows // size) or 1


def column_of(block: pa.ListScalar, name: str) -> np.ndarray:
    """One column of a block; the components have one row per vector."""
    values = block.values.field(name)
    if name == "scaled":
        return values.flatten().to_numpy().reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)
