"""Feature drift by Population Stability Index (PSI).

For each feature, the baseline's deciles give the bin edges: eleven
linearly interpolated quantiles, equal edges kept once, the outer two opened
to -inf and +inf.  Each side's share of rows per bin (left-closed bins,
floored at 1e-6 and not renormalised) gives
``PSI = sum((current - baseline) * ln(current / baseline))``.  A baseline
with fewer than three distinct edges scores 0 however far the data moves;
``n_edges`` is reported so that case shows.

Values are handled in long form ``(feature, value)``.  The edges table has
at most one row per feature with at most ``n_bins + 1`` edges, so it is
broadcast to every task; bin counts are partial aggregates, and everything
after them is a table of at most ``features x bins`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.session import checkpoint_root

SHARE_FLOOR = 1e-6
MODERATE, STRONG = 0.10, 0.25
STABLE_STATUS, MODERATE_STATUS, STRONG_STATUS = "stable", "moderate", "strong"
ADVICE = {STABLE_STATUS: "no_action", MODERATE_STATUS: "watch", STRONG_STATUS: "retrain"}
# Cuts are rounded to this many places so that an interpolation landing a
# hair beside a data value cannot move a block of tied values across bins.
CUT_PLACES = 9


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, value)`` rows of the chosen columns as doubles, NULLs dropped."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return (wide.unpivot([], cols, "feature", "value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _cut_rows(quantiles: DataFrame) -> DataFrame:
    distinct = F.array_distinct(F.array_sort(F.col("q")))
    n = F.size(distinct)
    opened = F.transform(distinct, lambda x, i: F.when(i == 0, F.lit(float("-inf")))
                         .when(i == n - 1, F.lit(float("inf"))).otherwise(x))
    return (quantiles.select("feature", opened.alias("edges"), n.cast("int").alias("n_edges"))
            .select("feature", F.posexplode("edges").alias("edge_index", "edge"), "n_edges")
            .select("feature", F.col("edge_index").cast("int"), "edge", "n_edges"))


def _probabilities(n_bins: int):
    return F.array(*[F.lit(k / n_bins) for k in range(n_bins + 1)])


def quantile_cuts(baseline: DataFrame, n_bins: int = 10) -> DataFrame:
    """Exact interpolated quantile edges per feature of a long baseline.

    Distinct values with their counts are sorted into ranges, each a task of its own.
    From the rows per range follows the rank at which a range starts, so every
    range finds the values at the wanted ranks by itself.
    """
    spark = baseline.sparkSession
    checkpoint_root(spark)
    # With their number given, the ranges are the same wherever the plan reads them.
    ranges = (baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "feature", "value")
              .withColumn("range", F.spark_partition_id()))
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per feature and range.
    starts = (ranges.groupBy("feature", "range").agg(F.sum("n").alias("size"))
              .select("feature", "range", F.sum("size").over(feature).alias("total"),
                      F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
    up_to = F.sum("n").over(Window.partitionBy("feature", "range").orderBy("value"))
    ranked = (ranges.withColumn("up_to", up_to).join(F.broadcast(starts), ["feature", "range"])
              .select("feature", "value", (F.col("start") + F.col("up_to")).alias("end"), "n",
                      (F.col("total") - 1).alias("last")))

    def weight(k):
        """What a value adds to edge ``k``, which lies between the values at two neighbouring ranks."""
        low, over = F.floor(F.col("last") * k / n_bins), F.pmod(F.col("last") * k, F.lit(n_bins)) / n_bins
        holds = [(r >= F.col("end") - F.col("n")) & (r < F.col("end")) for r in (low, low + 1)]
        return F.when(holds[0], 1 - over).otherwise(0.0) + F.when(holds[1], over).otherwise(0.0)

    edges = ranked.groupBy("feature").agg(*[
        F.sum(F.when(weight(k) > 0, weight(k) * F.col("value"))).alias(f"q{k}") for k in range(n_bins + 1)])
    return _cut_rows(edges.select("feature", F.array(
        *[F.round(f"q{k}", CUT_PLACES) for k in range(n_bins + 1)]).alias("q")).checkpoint())


def approx_quantile_cuts(baseline: DataFrame, n_bins: int = 10,
                         relative_error: float = 0.0005) -> DataFrame:
    """Quantile edges from a fixed-size sketch: each within ``relative_error * n`` in rank.

    Every edge is an actual baseline value (no interpolation).  Memory per
    feature is bounded by the sketch size, whatever the number of rows.
    """
    accuracy = int(round(1 / relative_error))
    q = (baseline.groupBy("feature")
         .agg(F.percentile_approx("value", _probabilities(n_bins), accuracy).alias("q")))
    return _cut_rows(q)


def _inner_edges(cuts: DataFrame) -> DataFrame:
    """One row per feature with at least 3 edges: its inner edges, ascending."""
    return (cuts.where(F.col("n_edges") >= 3)
            .groupBy("feature", "n_edges")
            .agg(F.array_sort(F.collect_list(F.struct("edge_index", "edge"))).alias("e"))
            .select("feature", "n_edges",
                    F.slice(F.transform("e", lambda s: s["edge"]), 2,
                            F.col("n_edges") - 2).alias("inner")))


def bin_shares(baseline: DataFrame, current: DataFrame, cuts: DataFrame) -> DataFrame:
    """Baseline and current share of rows per feature and bin, floored at 1e-6.

    Bin ``i`` holds ``edge_i <= v < edge_(i+1)``; empty bins are included.
    Only features with at least three distinct edges get bins.
    """
    inner = F.broadcast(_inner_edges(cuts))
    sides = (baseline.select("feature", "value", F.lit(0).alias("side"))
             .unionByName(current.select("feature", "value", F.lit(1).alias("side"))))
    binned = sides.join(inner, "feature").select(
        "feature", "side",
        F.size(F.filter("inner", lambda c: c <= F.col("value"))).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == 0).alias("b"), F.count_if(F.col("side") == 1).alias("c"))
    grid = inner.select("feature", F.explode(F.sequence(F.lit(0), F.col("n_edges") - 2)).alias("bin"))
    full = grid.join(counts, ["feature", "bin"], "left").na.fill(0, ["b", "c"])
    totals = full.groupBy("feature").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    share = lambda k, n: F.greatest(F.coalesce(F.try_divide(F.col(k), F.col(n)), F.lit(0.0)),
                                    F.lit(SHARE_FLOOR))
    return (full.join(totals, "feature")
            .select("feature", F.col("bin").cast("int"),
                    share("b", "nb").alias("baseline_share"),
                    share("c", "nc").alias("current_share")))


def feature_psi(shares: DataFrame, cuts: DataFrame) -> DataFrame:
    """PSI per feature; exactly 0 when the feature has fewer than three edges."""
    term = ((F.col("current_share") - F.col("baseline_share"))
            * F.log(F.col("current_share") / F.col("baseline_share")))
    psi = shares.groupBy("feature").agg(F.sum(term).alias("psi"))
    edges = cuts.select("feature", "n_edges").distinct()
    return (edges.join(psi, "feature", "left")
            .select("feature", F.when(F.col("n_edges") < 3, F.lit(0.0))
                    .otherwise(F.coalesce("psi", F.lit(0.0))).alias("psi"), "n_edges"))


def feature_psi_by(baseline: DataFrame, current: DataFrame, cuts: DataFrame, group: str) -> DataFrame:
    """PSI of each ``group`` of current rows: ``group, feature, rows, psi``.

    Edges and baseline shares come from the whole baseline, so one group's
    result does not depend on the others.  A group and feature make one row.
    """
    inner = F.broadcast(_inner_edges(cuts))
    expected = bin_shares(baseline, baseline, cuts).select("feature", "bin", "baseline_share")
    totals = current.groupBy(group, "feature").agg(F.count(F.lit(1)).alias("rows"))
    binned = (current.join(inner, "feature")
              .withColumn("bin", F.size(F.filter("inner", lambda c: c <= F.col("value"))))
              .groupBy(group, "feature", "bin").agg(F.count(F.lit(1)).alias("n")))
    share = F.greatest(F.coalesce("n", F.lit(0)) / F.col("rows"), F.lit(SHARE_FLOOR))
    term = (share - F.col("baseline_share")) * F.log(share / F.col("baseline_share"))
    return (totals.join(expected, "feature", "left").join(binned, [group, "feature", "bin"], "left")
            .groupBy(group, "feature").agg(F.max("rows").alias("rows"), F.coalesce(F.sum(term), F.lit(0.0)).alias("psi")))


def drift_status(psi: DataFrame, moderate: float = MODERATE, strong: float = STRONG) -> DataFrame:
    """Label each feature from its unrounded PSI: above ``strong``, above ``moderate``, else stable."""
    p = F.col("psi")
    return psi.withColumn("status", F.when(p > strong, F.lit(STRONG_STATUS))
                          .when(p > moderate, F.lit(MODERATE_STATUS))
                          .otherwise(F.lit(STABLE_STATUS)))


def _severity(status: F.Column) -> F.Column:
    return (F.when(status == STRONG_STATUS, 2).when(status == MODERATE_STATUS, 1).otherwise(0))


def _status_of(severity: F.Column) -> F.Column:
    return (F.when(severity == 2, F.lit(STRONG_STATUS)).when(severity == 1, F.lit(MODERATE_STATUS))
            .otherwise(F.lit(STABLE_STATUS)))


def _advice(status: F.Column) -> F.Column:
    expr = F.when(status == STRONG_STATUS, F.lit(ADVICE[STRONG_STATUS]))
    expr = expr.when(status == MODERATE_STATUS, F.lit(ADVICE[MODERATE_STATUS]))
    return expr.otherwise(F.lit(ADVICE[STABLE_STATUS]))


def drift_verdict(statuses: DataFrame) -> DataFrame:
    """The worst status among the features, and the advice that goes with it."""
    overall = _status_of(F.coalesce(F.max(_severity(F.col("status"))), F.lit(0)))
    return (statuses.agg(overall.alias("overall"))
            .withColumn("recommendation", _advice(F.col("overall"))))


def monitor_rows(statuses: DataFrame) -> DataFrame:
    """Per-feature rows with the overall verdict and advice repeated on each.

    The verdict is a window over the whole (feature-sized) table, which
    holds one row per feature.
    """
    from pyspark.sql import Window
    worst = F.max(_severity(F.col("status"))).over(Window.partitionBy())
    return (statuses.withColumn("overall", _status_of(worst))
            .withColumn("recommendation", _advice(F.col("overall"))))


def drift_report(statuses: DataFrame, moderate: float = MODERATE, strong: float = STRONG) -> DataFrame:
    """One row holding the JSON drift report.

    Keys: ``date`` (run time, ISO text), ``thresholds``, ``features`` (PSI to
    4 places and status per feature), ``overall`` and ``recommendation``.
    """
    entries = F.map_from_entries(F.collect_list(F.struct(
        F.col("feature"), F.struct(F.round("psi", 4).alias("psi"), F.col("status").alias("status")))))
    overall = _status_of(F.coalesce(F.max(_severity(F.col("status"))), F.lit(0)))
    report = F.struct(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("date"),
        F.struct(F.lit(moderate).alias("moderate"), F.lit(strong).alias("strong")).alias("thresholds"),
        entries.alias("features"),
        overall.alias("overall"),
        _advice(overall).alias("recommendation"))
    return statuses.agg(F.to_json(report).alias("report"))
