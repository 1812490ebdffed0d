"""Mixing a corpus so that every source comes near a target number of words.

Each source's weight gives it a share of all words in the corpus, limited to
a multiple of what it has; the excess is shared again by weight.  A source
then takes whole passes over all its documents and, for the rest of its
budget, a subset whose sizes add up to it: documents are counted by exact
size, every length gives the same share, and bounded-knapsack dynamic
programming over the size counts fills a small rest.  Which documents of a
size are taken follows from a seeded draw on the document id.

Only counts per (source, size) reach one task: their number is bounded by the
longest document, not by the corpus.  Picking n documents of one size never
sorts them as a whole: draws fall into ranges that are ranked separately.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus
from ordertide.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
LARGEST_REPEAT = 3
DRAW_RANGES = 1024

#: The rest of a budget left to the dynamic programme, in words: it starts at
#: the first and doubles up to the second until the budget is met exactly.
LEAST_REST = 1 << 8
KNAPSACK_WORDS = 1 << 17


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   largest_repeat: int = LARGEST_REPEAT) -> DataFrame:
    """Target words per source: ``source, source_no, source_size, target``.

    Sources by code point, NULL last, take the weights in turn.  Raising one
    common level, each source gets level x weight until it reaches its limit;
    a source is at its limit exactly if the words handed out at the level
    where it gets there are at most all words.  The table has one row per
    source, so its windows run over a few rows in one task.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full_at", "source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    per_source = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("source_no", F.row_number().over(by_name) - 1)
                  .withColumn("weight", weight)
                  .withColumn("limit", F.col("source_size").cast("double") * largest_repeat)
                  .withColumn("full_at", F.col("limit") / F.col("weight"))
                  .withColumn("total", F.sum("source_size").over(everything).cast("double"))
                  .withColumn("limits", F.sum("limit").over(by_level))
                  .withColumn("heavier", F.sum("weight").over(everything) - F.sum("weight").over(by_level)))
    full = F.col("limits") + F.col("heavier") * F.col("full_at") <= F.col("total")
    level = ((F.col("total") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everything))
             / F.nullif(F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0)))
    return per_source.select("source", "source_no", "source_size", F.when(full, F.col("limit")).otherwise(
        F.least(F.col("limit"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))).alias("target"))


def share_sizes(sizes: np.ndarray, counts: np.ndarray, budget: int, start: float) -> np.ndarray:
    """Documents to take of each size so that every length gives the same share of a budget.

    Goes from the longest to the shortest.  Fractions of a document are carried
    on to the next size, beginning with ``start`` (0 to 1), so sizes held by one
    document each are taken as often as common ones.  The share follows the
    words still open, which spreads what a long document leaves or takes over
    all shorter ones.  The sum never exceeds the budget.
    """
    taken = np.zeros(len(sizes), np.int64)
    due, left = start, int((sizes * counts).sum())
    for k in np.argsort(-sizes, kind="stable"):
        size, count = int(sizes[k]), int(counts[k])
        due += count * min(1.0, budget / left)
        left -= size * count
        # What the shorter documents cannot fill has to come from this size.
        needed = -((left - budget) // size)
        taken[k] = min(max(int(due), needed), count, budget // size)
        due = min(max(due - int(taken[k]), 0.0), 1.0)
        budget -= size * int(taken[k])
    return taken


def fill_rest(sizes: np.ndarray, counts: np.ndarray, budget: int, order: np.ndarray) -> np.ndarray:
    """Documents to take of each size so that their sum is the largest within a small budget."""
    taken = np.zeros(len(sizes), np.int64)
    budget = min(budget, int((sizes * counts)[sizes <= budget].sum()))
    # reached[w] is the step that first made a sum of w words; each step offers
    # 1, 2, 4, ... documents of one size, so every count up to its bound occurs.
    reached = np.full(budget + 1, -1, np.int64)
    reached[0] = 0
    steps: list[tuple[int, int]] = [(0, 0)]
    for k in order:
        left, lot = min(int(counts[k]), budget // int(sizes[k])), 1
        while left > 0 and reached[budget] < 0:
            lot = min(lot, left)
            words = lot * int(sizes[k])
            fresh = (reached[:-words] >= 0) & (reached[words:] < 0)
            reached[words:][fresh] = len(steps)
            steps.append((int(k), lot))
            left, lot = left - lot, lot * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        k, lot = steps[reached[at]]
        taken[k] += lot
        at -= lot * int(sizes[k])
    return taken


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int,
                window: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many documents of each size to take so that their words sum to ``budget``.

    Every length gives the same share; only a rest of at most about ``window``
    words is left to a bounded knapsack, and no more of it than an exact sum
    needs.  The sum never exceeds the budget.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(sizes), np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    draw = np.random.default_rng(seed)
    start, order = draw.random(), draw.permutation(len(sizes))
    best, least_open, rest = np.zeros(len(sizes), np.int64), budget + 1, min(LEAST_REST, window)
    while least_open:
        taken = share_sizes(sizes, counts, max(budget - rest, 0), start)
        taken += fill_rest(sizes, counts - taken, budget - int((taken * sizes).sum()), order)
        still_open = budget - int((taken * sizes).sum())
        if still_open < least_open:
            best, least_open = taken, still_open
        if rest >= min(budget, window):
            break
        rest *= 2
    return best


def plan_sizes(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Per source and size: whole passes over its documents, and how many to take once more."""
    counts = (sized.where("size > 0").groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("n"))
              .join(targets.select("source_no", "source_size", "target"), "source_no"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        source_no, have, target = int(rows.source_no[0]), int(rows.source_size[0]), round(float(rows.target[0]))
        rows = rows.sort_values("size")
        extra = fill_budget(rows["size"].to_numpy(), rows.n.to_numpy(), target % have,
                            zlib.crc32(f"{seed}:{source_no}".encode()))
        return pd.DataFrame({"source_no": source_no, "size": rows["size"], "passes": target // have, "extra": extra})

    return counts.groupBy("source_no").applyInPandas(fit, "source_no int, size long, passes long, extra long")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                largest_repeat: int = LARGEST_REPEAT, seed: int = 42) -> DataFrame:
    """How many words the mix takes of every document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns
    are ignored.  Returns per row ``doc_id, size, source_size, target, taken,
    source``: ``taken`` is the size times the number of passes, at most
    ``largest_repeat``.  A NULL or blank text has size 0 and is never taken;
    NULL sources form one source.  An empty table gives an empty result.
    Reruns with the same seed agree, however the rows are partitioned.
    """
    checkpoint_root(documents.sparkSession)
    # Sizes are read five times below; the written table has three short columns.
    sized = documents.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sized, weights, largest_repeat).checkpoint()
    numbered = (sized.join(targets, sized.source.eqNullSafe(targets.source))
                .select("doc_id", sized.source, "size", "source_no", "source_size", "target")
                .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
                .withColumn("slot", F.pmod("draw", F.lit(DRAW_RANGES))))
    keys = ["source_no", "size", "slot"]
    below = Window.partitionBy("source_no", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(below), F.lit(0)))
              .join(plan_sizes(numbered, targets, seed), ["source_no", "size"])
              .select(*keys, "passes", (F.col("extra") - F.col("before")).alias("quota")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "doc_id"))
    return (numbered.withColumn("place", place).join(quotas, keys, "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce(F.col("size") * (F.col("passes") + (F.col("place") <= F.col("quota")).cast("long")),
                               F.lit(0)).alias("taken"), "source"))


def apply_mix(documents: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    copies = (mix_sources(documents, seed=seed).where("taken > 0")
              .groupBy("doc_id").agg(F.max(F.expr("taken div size")).cast("int").alias("copies")))
    # The whole row travels as one column, so its names cannot clash with these.
    return (documents.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents in the corpus."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))
