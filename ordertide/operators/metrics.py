"""Classifier evaluation: ROC AUC, thresholds, confusion matrix, classification report.

All take any scored table (a score or probability column and a 0/1
label).  A row is predicted positive when its score is strictly above the
threshold, so a score of exactly 0.5 predicts the negative class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def score_ranks(scored: DataFrame, score: str = "score", label: str = "label",
                buckets: int = 1024) -> DataFrame:
    """One row per distinct score: its positives and negatives, and those scored lower.

    Columns ``s``, ``pos``, ``neg``, ``pos_below``, ``neg_below``.  Rows without
    a score or label are left out.

    Distributed ranking without a global sort: rows are first reduced to one
    row per distinct score with its positive and negative counts.  The
    distinct scores are cut into at most ``buckets`` ranges by approximate
    quantiles; the rows below each range come from running totals over
    that small table of range counts, and inside a range a window ordered by
    score adds the rows below each score.  Each task ranks one range,
    so no task sees all scores.
    """
    s, y = F.col(score), F.col(label)
    per_score = (scored.where(s.isNotNull() & y.isNotNull())
                 .groupBy(s.cast("double").alias("s"))
                 .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    # The range bounds are one row of at most buckets - 1 values, attached to
    # every row as a scalar subquery (computed once, no join).
    bounds = per_score.agg(F.percentile_approx(
        "s", F.array(*[F.lit(i / buckets) for i in range(1, buckets)]), 10 * buckets)).scalar()
    ranged = (per_score.withColumn("b", bounds)
              .select("s", "pos", "neg",
                      F.size(F.filter(F.coalesce("b", F.array().cast("array<double>")),
                                      lambda c: c < F.col("s"))).alias("r")))
    lower_ranges = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per range, so the table is broadcast.
    below_range = (ranged.groupBy("r").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
                   .select("r", F.sum("p").over(lower_ranges).alias("pos_before"),
                           F.sum("n").over(lower_ranges).alias("neg_before")))
    in_range = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)

    def below(cls: str):
        return (F.coalesce(F.col(f"{cls}_before"), F.lit(0))
                + F.coalesce(F.sum(cls).over(in_range), F.lit(0))).alias(f"{cls}_below")

    return ranged.join(F.broadcast(below_range), "r").select("s", "pos", "neg", below("pos"), below("neg"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            buckets: int = 1024) -> DataFrame:
    """Area under the ROC curve by the rank-sum rule; tied scores count half.

    ``auc = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (n_pos * n_neg)``, NULL when a class is empty.
    """
    ranked = score_ranks(scored, score, label, buckets)
    wins = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    totals = ranked.agg(F.sum(wins).alias("w"), F.sum("pos").alias("n_pos"),
                        F.sum("neg").alias("n_neg"))
    return totals.select(
        F.try_divide(F.col("w"), F.col("n_pos") * F.col("n_neg")).alias("auc"),
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))


def threshold_tradeoff(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows flagged, positives caught, precision and recall at every distinct score as threshold.

    A row is flagged when its score is at or above the threshold.  Recall is NULL
    when there are no positives.
    """
    labelled = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    # One row of totals, read as a scalar subquery.
    totals = labelled.agg(F.struct(F.count_if(F.col(label) == 1).alias("pos"),
                                   F.count_if(F.col(label) == 0).alias("neg"))).scalar()
    ranked = score_ranks(scored, score, label).withColumn("total", totals)
    return (ranked.select(F.col("s").alias("threshold"), F.col("total.pos").alias("churned"),
                          (F.col("total.pos") - F.col("pos_below")).alias("caught"),
                          (F.col("total.neg") - F.col("neg_below")).alias("others"))
            .select("threshold", (F.col("caught") + F.col("others")).alias("flagged"), "caught",
                    (F.col("caught") / (F.col("caught") + F.col("others"))).alias("precision"),
                    F.try_divide("caught", "churned").alias("recall")))


def confusion_matrix(scored: DataFrame, score: str = "score", label: str = "label",
                     threshold: float = 0.5) -> DataFrame:
    """Four rows of (actual, predicted, count), zero-filled."""
    counts = (scored.where(F.col(label).isNotNull())
              .select(F.col(label).cast("int").alias("actual"),
                      F.when(F.col(score) > threshold, 1).otherwise(0).alias("predicted"))
              .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count")))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                 "actual int, predicted int")
    # The grid has four rows, so it is broadcast.
    return (F.broadcast(grid).join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Computed from the four confusion counts; an empty denominator gives 0.
    """
    c = confusion.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p),
                                     F.col("count")).otherwise(0)).alias(f"n{a}{p}")
                        for a in (0, 1) for p in (0, 1)])
    n = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    p0, r0 = ratio(F.col("n00"), F.col("n00") + F.col("n10")), ratio(F.col("n00"), F.col("n00") + F.col("n01"))
    p1, r1 = ratio(F.col("n11"), F.col("n11") + F.col("n01")), ratio(F.col("n11"), F.col("n11") + F.col("n10"))
    s0, s1 = F.col("n00") + F.col("n01"), F.col("n10") + F.col("n11")
    wide = c.select(p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                    ratio(F.col("n00") + F.col("n11"), n).alias("acc"), n.alias("n"))
    w = lambda a, b: ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))
    def row(label, precision, recall, f1_score, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_score.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")))
    return wide.select(F.inline(rows)).select(
        "label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def recall_of(confusion: DataFrame, cls: int = 1) -> DataFrame:
    """Recall of one class from confusion counts (0 when the class is empty)."""
    tp = F.sum(F.when((F.col("actual") == cls) & (F.col("predicted") == cls), F.col("count")).otherwise(0))
    pos = F.sum(F.when(F.col("actual") == cls, F.col("count")).otherwise(0))
    return confusion.agg(F.coalesce(F.try_divide(tp.cast("double"), pos.cast("double")),
                                    F.lit(0.0)).alias("recall"))
