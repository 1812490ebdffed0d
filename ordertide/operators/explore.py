"""Exploratory statistics of the churn dataset.

Class balance, per-class density histograms of the mean gap, and the
Pearson correlation of each feature with the label.  Each is one or two
aggregations; nothing is pulled to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.features import FEATURES, LABEL


def class_balance(dataset: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per class present: its rows, all rows and the overall churn rate."""
    per_class = dataset.groupBy(label).agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum(F.col(label)).alias("_positives"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    rate = F.sum("_positives").over(everything) / total
    return (per_class.select(F.col(label).cast("int").alias(label), "rows",
                             total.alias("total"), rate.cast("double").alias("churn_rate"))
            .orderBy(label))


def class_histogram(dataset: DataFrame, column: str = "gap_mean", label: str = LABEL,
                    bins: int = 40) -> DataFrame:
    """Density histogram of ``column`` per class, ``bins`` equal bins over each class's range.

    Bins are closed on the left, the last also on the right; a class whose
    values are all equal gets the range ``value - 0.5 .. value + 0.5``.
    ``density = count / (n * width)``; empty bins are listed with 0.
    """
    v = F.col(column).cast("double")
    ranges = (dataset.where(v.isNotNull()).groupBy(label)
              .agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_lo2", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")))
              .withColumn("_hi2", F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")))
              .withColumn("_w", (F.col("_hi2") - F.col("_lo2")) / bins))
    # One row per class: a proven bound for the broadcast.  The first guess
    # floor((v - lo) / w) is corrected against the bin's own edges
    # lo + i * w, as a histogram over those edges would place the value.
    edge = lambda i: F.when(i >= bins, F.col("_hi2")).otherwise(F.col("_lo2") + i * F.col("_w"))
    guess = F.least(F.floor((F.col("_v") - F.col("_lo2")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    binned = (dataset.where(v.isNotNull()).select(label, v.alias("_v"))
              .join(F.broadcast(ranges), label)
              .withColumn("_b", guess)
              .withColumn("_b", F.when(F.col("_v") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
              .withColumn("_b", F.when((F.col("_v") >= edge(F.col("_b") + 1)) & (F.col("_b") < bins - 1),
                                       F.col("_b") + 1).otherwise(F.col("_b")))
              .select(label, F.col("_b").alias("bin")))
    counts = binned.groupBy(label, "bin").agg(F.count(F.lit(1)).alias("_c"))
    grid = ranges.select(label, "_lo2", "_w", "_n",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [label, "bin"], "left")
            .select(F.col(label).cast("int").alias(label), "bin",
                    (F.col("_lo2") + F.col("bin") * F.col("_w")).alias("bin_start"),
                    F.when(F.col("bin") == bins - 1, F.col("_lo2") + bins * F.col("_w"))
                    .otherwise(F.col("_lo2") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
                    (F.coalesce(F.col("_c"), F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density"))
            .orderBy(label, "bin"))


def label_correlations(dataset: DataFrame, features: list[str] = FEATURES,
                       label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label, ranked from most negative.

    ``covar_pop / (stddev_pop * stddev_pop)`` in one aggregate; NULL when
    either side is constant.  NULL correlations rank last; ties by name.
    """
    y = F.col(label).cast("double")
    stats = dataset.agg(*[F.try_divide(F.covar_pop(F.col(f).cast("double"), y),
                                       F.stddev_pop(F.col(f).cast("double")) * F.stddev_pop(y)).alias(f)
                          for f in features])
    long = stats.unpivot([], features, "feature", "correlation")
    cleaned = long.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
    order = Window.orderBy(F.asc_nulls_last("correlation"), F.col("feature"))
    return cleaned.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


def preview_rows(dataset: DataFrame, key: str = "user_id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-n, not a sort of the whole table)."""
    return dataset.orderBy(key).limit(n)


def churn_exploration(dataset: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Class balance, histograms and correlations as one long table.

    Columns: ``section`` (balance, histogram, correlation), ``churn``,
    ``item`` (bin number or feature), ``value`` (rows, density or
    correlation) and ``extra`` (churn rate, bin start, or rank).
    """
    balance = class_balance(dataset, label).select(
        F.lit("balance").alias("section"), F.col(label).alias("churn"), F.lit(None).cast("string").alias("item"),
        F.col("rows").cast("double").alias("value"), F.col("churn_rate").alias("extra"))
    hist = class_histogram(dataset, "gap_mean", label).select(
        F.lit("histogram").alias("section"), F.col(label).alias("churn"), F.col("bin").cast("string").alias("item"),
        F.col("density").alias("value"), F.col("bin_start").alias("extra"))
    corr = label_correlations(dataset, features, label).select(
        F.lit("correlation").alias("section"), F.lit(None).cast("int").alias("churn"), F.col("feature").alias("item"),
        F.col("correlation").alias("value"), F.col("rank").cast("double").alias("extra"))
    return reduce(DataFrame.unionByName, [balance, hist, corr])
