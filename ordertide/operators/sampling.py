"""Repeatable sampling: capped samples and exact stratified splits.

Both choose, inside each group, the rows with the smallest seeded hash
draw.  The draw depends only on the seed and the row's content, so the same
input and seed give the same rows however the data is partitioned, and the
chosen counts are exact (``randomSplit`` and ``sampleBy`` give neither).

Choosing "the q smallest draws of a group" without a window over the whole
group (a class can hold most of the rows):

1. identical rows are first collapsed to one row with a multiplicity, a
   partial aggregate, so a block of copies never gathers in one task;
2. each distinct row's draw falls in one of 4096 ranges; a table of counts
   per (group, range), at most ``groups x 4096`` rows, gives by running
   totals how many rows lie below each range;
3. ranges entirely under the quota are taken whole and ranges entirely over
   it are left out; only the one range per group that straddles the quota
   is ordered, by a window over that range alone;
4. a distinct row straddling the quota is split between its copies, which
   are expanded back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import seeded_uniform

RANGES = 4096


def _row_key(cols: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def take_lowest(df: DataFrame, quotas: DataFrame, group: list[str], seed: int,
                flag: str = "_chosen", copy_index: bool = False) -> DataFrame:
    """Mark with ``flag`` the ``quota`` rows of each group with the smallest draws.

    ``quotas`` has the ``group`` columns and an integer ``quota`` (one row
    per group, a small table).  Every input row comes back exactly once;
    with ``copy_index`` a ``_copy`` column numbers identical rows 0, 1, ...
    """
    cols = df.columns
    distinct = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
                .withColumn("_key", _row_key(cols))
                .withColumn("_u", seeded_uniform(seed, F.col("_key")))
                .withColumn("_r", F.floor(F.col("_u") * RANGES).cast("int")))
    hist = distinct.groupBy(*group, "_r").agg(F.sum("_m").alias("_in_range"))
    running = Window.partitionBy(*group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    # At most groups x RANGES rows: a proven bound, so the table is broadcast.
    ranges = (hist.withColumn("_before", F.coalesce(F.sum("_in_range").over(running), F.lit(0)))
              .join(quotas.select(*group, "quota"), group)
              .select(*group, "_r", "_in_range", "_before", "quota"))
    marked = distinct.join(F.broadcast(ranges), [*group, "_r"])
    whole = (F.col("_before") + F.col("_in_range") <= F.col("quota")) | (F.col("_before") >= F.col("quota"))
    settled = marked.where(whole).withColumn(
        "_take", F.when(F.col("_before") >= F.col("quota"), F.lit(0)).otherwise(F.col("_m")))
    within = Window.partitionBy(*group, "_r").orderBy("_u", "_key").rowsBetween(
        Window.unboundedPreceding, -1)
    straddling = (marked.where(~whole)
                  .withColumn("_below", F.col("_before") + F.coalesce(F.sum("_m").over(within), F.lit(0)))
                  .withColumn("_take", F.least(F.col("_m"), F.greatest(
                      F.col("quota") - F.col("_below"), F.lit(0))))
                  .drop("_below"))
    counted = settled.unionByName(straddling)
    copies = F.concat(F.array_repeat(F.lit(True), F.col("_take").cast("int")),
                      F.array_repeat(F.lit(False), (F.col("_m") - F.col("_take")).cast("int")))
    out = counted.select(*cols, F.posexplode(copies).alias("_copy", flag))
    return out if copy_index else out.drop("_copy")


def number_rows(df: DataFrame, seed: int = 42, position: str = "position") -> DataFrame:
    """Number all rows 0, 1, ... in a random order that the seed and the rows decide.

    Rows are ordered within ranges of their draw only, each range starting where
    the lower ones end, so no task orders the whole table.
    """
    cols = df.columns
    distinct = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).withColumn("_key", _row_key(cols))
                .withColumn("_u", seeded_uniform(seed, F.col("_key")))
                .withColumn("_r", F.floor(F.col("_u") * RANGES).cast("int")))
    lower = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    # At most RANGES rows, so the table is broadcast.
    starts = (distinct.groupBy("_r").agg(F.sum("_m").alias("_n"))
              .select("_r", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_r").orderBy("_u", "_key").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_start") + F.coalesce(F.sum("_m").over(within), F.lit(0))
    return (distinct.join(F.broadcast(starts), "_r").withColumn("_first", first)
            .select(*cols, F.explode(F.sequence("_first", F.col("_first") + F.col("_m") - 1)).alias(position)))


def cap_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """All rows if there are at most ``n``, else exactly ``n`` drawn without replacement."""
    quotas = df.agg(F.least(F.count(F.lit(1)), F.lit(n)).alias("quota")).withColumn("_g", F.lit(0))
    chosen = take_lowest(df.withColumn("_g", F.lit(0)), quotas, ["_g"], seed)
    return chosen.where(F.col("_chosen")).drop("_g", "_chosen")


def class_quotas(df: DataFrame, label: str, test_share: float) -> DataFrame:
    """Test rows per class: ``ceil(test_share * n)`` shared by largest remainder.

    Each class gets ``floor(T * n_c / n)``; the rows left over go one each
    to the classes with the largest fractional remainders (ties to the
    smaller label).  Works on the per-class count table, one row per class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()
    total = F.sum("n_c").over(everything)
    test_total = F.ceil(F.lit(test_share) * total)
    share = test_total * F.col("n_c") / total
    with_floor = (counts.withColumn("_t", test_total).withColumn("_share", share)
                  .withColumn("_floor", F.floor("_share"))
                  .withColumn("_rem", F.col("_share") - F.col("_floor")))
    left = F.col("_t") - F.sum("_floor").over(everything)
    order = Window.orderBy(F.desc("_rem"), F.col(label))
    return (with_floor.withColumn("_left", left)
            .withColumn("_pos", F.row_number().over(order))
            .select(label, (F.col("_floor") + F.when(F.col("_pos") <= F.col("_left"), 1)
                            .otherwise(0)).cast("long").alias("quota")))


def stratified_split(df: DataFrame, label: str = "churn", test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) with exact per-class test counts."""
    chosen = take_lowest(df, class_quotas(df, label, test_share), [label], seed, "_test")
    return chosen.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")
