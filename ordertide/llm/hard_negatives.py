"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

An anchor's positives are the closest rows of its own label.  For each of them the
closest rows of other labels are wanted whose score lies in a window below the
positive's score: near enough to teach a model something, but not so near that
the label may be wrong.

Rows are packed into blocks, and each block becomes an R-tree: rows are sorted and
tiled coordinate by coordinate, label by label, and every node keeps the smallest
and largest value of each coordinate.  From these follows an interval that holds
the inner products of all rows below a node.  A queue visits nodes by their upper
bound and leaves out those outside the window, or below the last of the best
rows found so far.  Anchors meet every block once for the positives and once for
the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.inner_products import (QUERY_BLOCK, VECTOR_BLOCK, blocks_for, column_of, inner_products, largest,
                                          pairs_of_blocks, scaled_vectors)

LEAF = 128
CHILDREN = 8


def tiles(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Sort-tile-recursive packing: ``rows`` dealt to tiles of at most ``leaf`` neighbouring ones."""
    n_tiles = -(-len(rows) // leaf)
    n_axes = min(vectors.shape[1], max(int(np.log2(max(n_tiles, 1))), 1))
    widest = np.argsort(-np.ptp(vectors[rows], axis=0), kind="stable")[:n_axes]

    def tile(part: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        if len(part) <= leaf:
            return [part]
        wanted = -(-len(part) // leaf)
        slabs = int(np.ceil(wanted ** (1 / len(axes)) - 1e-9))
        size = leaf * -(-wanted // slabs)
        part = part[np.argsort(vectors[part, axes[0]], kind="stable")]
        return [t for i in range(0, len(part), size) for t in tile(part[i:i + size], axes[1:])]

    return tile(rows, widest)


class BoxTree:
    """An R-tree over rows of whole numbers; each leaf holds rows of one label."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        packed = [t for label in np.unique(labels) for t in tiles(vectors, np.flatnonzero(labels == label))]
        order = np.concatenate(packed)
        self.vectors, self.ids = vectors[order], ids[order]
        self.size = largest(self.vectors)
        edges = np.cumsum([0, *map(len, packed)])
        label = labels[order][edges[:-1]]
        # Per node: box corners, range of labels, and the rows or nodes below it.
        low, high = np.minimum.reduceat(self.vectors, edges[:-1]), np.maximum.reduceat(self.vectors, edges[:-1])
        levels = [(low, high, label, label, edges[:-1], edges[1:])]
        begin = 0
        while len(low) > 1:
            first = np.arange(0, len(low), CHILDREN)
            last = np.minimum(first + CHILDREN, len(low))
            below = levels[-1]
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            levels.append((low, high, np.minimum.reduceat(below[2], first), np.maximum.reduceat(below[3], first),
                           begin + first, begin + last))
            begin += len(below[0])
        self.n_leaves = len(packed)
        self.low, self.high, self.least_label, self.most_label, self.first, self.last = map(np.concatenate, zip(*levels))

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and node the least and most that an inner product below it can be."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        slack = 1e-12 * (np.abs(queries) @ np.maximum(np.abs(self.low), np.abs(self.high)).T)  # for rounded sums
        return up @ self.low.T + down @ self.high.T - slack, up @ self.high.T + down @ self.low.T + slack

    def nodes_with(self, label: int, same: bool) -> np.ndarray:
        """Whether a node can hold rows of this label, or of another one."""
        if same:
            return (self.least_label <= label) & (label <= self.most_label)
        return (self.least_label != label) | (self.most_label != label)

    def best(self, scores_of: Callable[[int], np.ndarray], interval: tuple[np.ndarray, np.ndarray], open_: np.ndarray,
             own_id: int, k: int, least: float = -np.inf, most: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows from ``least`` to ``most`` below the ``open_`` nodes.

        ``scores_of`` gives a leaf's scores.  Ties go to the smaller id.
        """
        below, above = interval
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        queue = [(-above[-1], len(above) - 1)] if open_[-1] and below[-1] <= most else []
        while queue:
            bound, node = heappop(queue)
            if -bound < least:
                break
            first, last = self.first[node], self.last[node]
            if node >= self.n_leaves:
                inside = open_[first:last] & (above[first:last] >= least) & (below[first:last] <= most)
                for child in first + np.flatnonzero(inside):
                    heappush(queue, (-above[child], child))
                continue
            score = scores_of(node)
            fits = np.flatnonzero((score >= least) & (score <= most) & (self.ids[first:last] != own_id))
            if len(fits):
                ids, scores = np.append(ids, self.ids[first + fits]), np.append(scores, score[fits])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _search(batches: Iterator[pa.RecordBatch], k: int, window: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Best rows of one block of vectors for one block of anchors, per row of the input.

    Without a ``window`` the rows have the anchor's label.  Otherwise they have
    another one, and score within these percentages of each of its positives.
    """
    for batch in batches:
        for anchors, vectors in zip(batch.column("queries"), batch.column("vectors")):
            anchor_ids, anchor_labels, queries = (column_of(anchors, c) for c in ("vec_id", "label", "scaled"))
            tree = BoxTree(*(column_of(vectors, c) for c in ("scaled", "label", "vec_id")))
            below, above = tree.intervals(queries)
            found = []
            for row, (anchor, label, query) in enumerate(zip(anchor_ids, anchor_labels, queries)):
                known: dict[int, np.ndarray] = {}

                def scores_of(leaf: int) -> np.ndarray:
                    if leaf not in known:
                        part = slice(tree.first[leaf], tree.last[leaf])
                        known[leaf] = inner_products(tree.vectors[part], tree.size[part], query)
                    return known[leaf]

                open_, interval = tree.nodes_with(label, window is None), (below[row], above[row])
                if window is None:
                    found.append((anchor, anchor, 0, *tree.best(scores_of, interval, open_, anchor, k)))
                    continue
                for positive in anchors.values.field("positives")[row].as_py():
                    score = positive["score"]
                    least, most = -(-window[0] * score // 100), window[1] * score // 100
                    if least <= most:
                        found.append((anchor, positive["vec_id"], score,
                                      *tree.best(scores_of, interval, open_, anchor, k, least, most)))
            sizes = [len(f[3]) for f in found]
            target = [np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in range(3)]
            rest = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (3, 4)]
            yield pa.RecordBatch.from_pydict(dict(zip(
                ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), target + rest)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The best ``n_negatives`` rows of other labels for every anchor and each of its positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``.  Components become
    ``floor(scale * x)``; the score is their inner product, ties go to the smaller
    id.  An anchor's positives are the ``n_positives`` best other rows of its
    label.  A negative's score lies within ``window`` percent of the positive's,
    ends included, so a positive with a negative score has none.  Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id or label take no part, nor do vectors that are NULL or
    empty or hold a NULL, NaN or infinity.  Vectors meet only those of their own
    length.  Repeated rows match once for each row, and a repeated anchor asks once.
    """
    usable = scaled_vectors(vectors.where("label is not null"), scale, F.col("label").cast("long").alias("label"),
                            F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    anchors = usable.where("asks").dropDuplicates(["vec_id"])
    n_blocks = blocks_for(anchors.count(), QUERY_BLOCK), blocks_for(usable.count(), VECTOR_BLOCK)

    def best(asking: DataFrame, k: int, bounds: tuple[int, int] | None) -> DataFrame:
        first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return (pairs_of_blocks(asking, usable, *n_blocks)
                .mapInArrow(lambda batches: _search(batches, k, bounds),
                            "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))

    positives = (best(anchors, n_positives, None).groupBy(F.col("anchor_id").alias("vec_id"))
                 .agg(F.collect_set(F.struct("vec_id", "score")).alias("positives")))
    return best(anchors.join(positives, "vec_id"), n_negatives, window).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
