"""The labelled churn dataset and its building blocks.

For every customer, the orders before the last one give five cadence
features (number of gaps, mean, population deviation, maximum and minimum
gap in days), and the gap just before the last order gives the label:
churned when it is 30 days or more.  The label order never enters the
features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.columns import exact_mean, round_half_up

FEATURES = ["n_gaps", "gap_mean", "gap_std", "gap_max", "gap_min"]
LABEL = "churn"
DATASET_COLUMNS = ["user_id", *FEATURES, LABEL]

_GAP = "days_since_prior_order"


def mark_last_order(orders: DataFrame) -> DataFrame:
    """Every order row with its customer's highest order number.

    Written as a per-user maximum joined back on the user (NULL users form
    one group through a null-safe key).  The maximum is aggregated partially
    before its shuffle, and the join is an equi-join whose skewed
    partitions adaptive execution can split, so a customer holding a large
    share of all rows does not end up in one task the way a window
    partitioned by user would put it.
    """
    rows = orders.select("user_id", "order_number", _GAP)
    last = (rows.groupBy("user_id").agg(F.max("order_number").alias("last_order_number"))
            .withColumnRenamed("user_id", "_uid"))
    return (rows.join(last, rows["user_id"].eqNullSafe(last["_uid"]))
            .select("user_id", "order_number", _GAP, "last_order_number"))


def history_orders(marked: DataFrame) -> DataFrame:
    """Rows before the customer's last order that carry a gap."""
    return (marked.where((F.col("order_number") < F.col("last_order_number"))
                         & F.col(_GAP).isNotNull())
            .select("user_id", "order_number", _GAP))


def history_gap_stats(history: DataFrame) -> DataFrame:
    """Per user: gap count, mean and population deviation (2 places), max, min.

    Mean and deviation are rounded half away from zero; the deviation of a
    single gap is 0.  All five are partial aggregates.
    """
    gap = F.col(_GAP)
    return (history.groupBy("user_id")
            .agg(F.count(gap).alias("n_gaps"),
                 F.sum(gap).alias("_sum"),
                 F.stddev_pop(gap.cast("double")).alias("_std"),
                 F.max(gap).cast("double").alias("gap_max"),
                 F.min(gap).cast("double").alias("gap_min"))
            .select("user_id", "n_gaps",
                    round_half_up(exact_mean("_sum", "n_gaps"), 2).alias("gap_mean"),
                    round_half_up(F.coalesce(F.col("_std"), F.lit(0.0)).cast("decimal(38,18)"),
                                  2).alias("gap_std"),
                    "gap_max", "gap_min"))


def customer_features(orders: DataFrame, min_gaps: int = 2) -> DataFrame:
    """The five features over all of a customer's orders, the latest included.

    For scoring customers as they are now; training features leave the last order out.
    """
    return (history_gap_stats(orders.where(F.col("user_id").isNotNull() & F.col(_GAP).isNotNull()))
            .where(F.col("n_gaps") >= min_gaps))


def churn_labels(marked: DataFrame, threshold_days: int = 30) -> DataFrame:
    """One row per last-order row: its gap and ``churn = gap >= threshold``.

    A NULL gap gives 0; a repeated last order gives one row per copy.
    """
    gap = F.col(_GAP)
    return (marked.where(F.col("order_number") == F.col("last_order_number"))
            .select("user_id", gap.alias("last_gap"),
                    F.when(gap >= threshold_days, 1).otherwise(0).alias(LABEL)))


def churn_dataset(orders: DataFrame, threshold_days: int = 30, min_gaps: int = 2) -> DataFrame:
    """One labelled row per eligible customer (per copy of a repeated last order).

    Equivalent to joining ``history_gap_stats`` of ``history_orders`` with
    ``churn_labels`` on the user and keeping users with at least ``min_gaps``
    gaps, but planned as aggregations around one equi-join:

    1. rows are aggregated per (user, order number): row count, gap count,
       gap sum and sum of squares (exact decimals), max and min gap, and how
       many rows have a gap at or over the threshold.  Identical copies
       collapse map-side, before any shuffle;
    2. each user's highest order number is a second, partial aggregate over
       those compact rows (one row per user);
    3. the compact rows are joined to it on the user, and one conditional
       aggregate per user keeps order numbers below the highest one for the
       features and the highest one for the label.

    A customer holding a large share of the rows shows up as a skewed join
    partition, which adaptive execution splits (with
    ``spark.sql.adaptive.forceOptimizeSkewedJoin``, as ``build_session``
    sets); the aggregate after the split join is partial, so the split parts
    are combined per user before the last, small shuffle.  A window
    partitioned by user would instead hold such a customer in one task.

    Each copy of the last order yields one output row with its own label.
    """
    gap = F.col(_GAP)
    per_order = (orders.where(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())
                 .groupBy("user_id", "order_number")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count(gap).alias("gaps"),
                      F.sum(gap).alias("s1"),
                      F.sum(gap * gap).alias("s2"),
                      F.max(gap).alias("gmax"),
                      F.min(gap).alias("gmin"),
                      F.count_if(gap >= threshold_days).alias("churned")))
    last = per_order.groupBy("user_id").agg(F.max("order_number").alias("last"))
    marked = per_order.join(last, "user_id")
    hist = F.col("order_number") < F.col("last")
    is_last = F.col("order_number") == F.col("last")
    per_user = (marked.groupBy("user_id")
                .agg(F.sum(F.when(hist, F.col("gaps"))).alias("n_gaps"),
                     F.sum(F.when(hist, F.col("s1"))).alias("s1"),
                     F.sum(F.when(hist, F.col("s2"))).alias("s2"),
                     F.max(F.when(hist, F.col("gmax"))).alias("gmax"),
                     F.min(F.when(hist, F.col("gmin"))).alias("gmin"),
                     F.sum(F.when(is_last, F.col("churned"))).alias("k1"),
                     F.sum(F.when(is_last, F.col("rows") - F.col("churned"))).alias("k0"))
                .where(F.col("n_gaps") >= min_gaps))
    n = F.col("n_gaps").cast("double")
    mean_d = F.col("s1").cast("double") / n
    var = F.greatest(F.col("s2").cast("double") / n - mean_d * mean_d, F.lit(0.0))
    labels = F.concat(F.array_repeat(F.lit(0), F.col("k0").cast("int")),
                      F.array_repeat(F.lit(1), F.col("k1").cast("int")))
    return per_user.select(
        "user_id", "n_gaps",
        round_half_up(exact_mean("s1", "n_gaps"), 2).alias("gap_mean"),
        round_half_up(F.sqrt(var).cast("decimal(38,18)"), 2).alias("gap_std"),
        F.col("gmax").cast("double").alias("gap_max"),
        F.col("gmin").cast("double").alias("gap_min"),
        F.explode(labels).alias(LABEL))


def complete_training_rows(dataset: DataFrame) -> DataFrame:
    """Rows with all five features and the label present."""
    return dataset.na.drop(subset=[*FEATURES, LABEL])
