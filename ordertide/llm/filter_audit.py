"""What each text filter removes, alone and in every order of filters.

Documents are first counted by the set of filters that they fail.  With five
filters there are at most 32 such sets in a part of the corpus, whatever its size,
so running every order of filters is a fold over small counts: each set walks
through each order and says at every step what its documents add to the counts
there, and the steps are summed over all sets.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus

#: Filters by letter: too few words, few distinct words, many capitals, odd signs, copy of an earlier text.
FILTERS = "ABCDE"
FEWEST_WORDS = 50
DISTINCT_SHARE, CAPITAL_SHARE = 65, 5  # in percent
ODD_SIGNS = "[#$%&*|]"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, a hash of the text, and the letters of filters A to D that it fails."""
    text = F.coalesce("text", F.lit(""))
    read = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    sized = read.select(
        "doc_id", "part", F.sha2("text", 256).alias("content"), F.size("words").alias("n_words"),
        F.size(F.array_distinct("words")).alias("n_distinct"), F.length("text").alias("n_chars"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
        F.col("text").rlike(ODD_SIGNS).alias("odd"))
    fails = {"A": F.col("n_words") < FEWEST_WORDS,
             "B": 100 * F.col("n_distinct").cast("long") < DISTINCT_SHARE * F.col("n_words").cast("long"),
             "C": 100 * F.col("n_capitals").cast("long") > CAPITAL_SHARE * F.col("n_chars").cast("long"),
             "D": F.col("odd")}
    return sized.select("doc_id", "part", "content", F.concat(
        *[F.when(failed, F.lit(letter)).otherwise(F.lit("")) for letter, failed in fails.items()]).alias("failed"))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones per ``part`` and set of ``failed`` filters.

    Copies are counted before they meet, so a text with very many copies is a
    few rows where its earliest document is found.
    """
    flags = (labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                          F.max(F.col("toxic") == 1).alias("bad")))
    kind = ["content", "part", "failed", "good", "bad"]
    by_id = (failed_filters(documents).join(flags, "doc_id", "left")
             .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "bad")})
             .groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n")))
    same = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first_id"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"))
    earliest = F.min("first_id").over(Window.partitionBy("content"))
    originals = F.col("unnamed") + F.when(F.col("first_id") == earliest, F.col("n_first")).otherwise(0)
    split = F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                    F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return (same.withColumn("originals", originals).select("part", "good", "bad", F.inline(split)).where("n > 0").groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
                 F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("n_toxic")))


def steps_of(order: Column) -> Column:
    """What one set of failed filters adds to the counts at each step of an order of filters."""
    def step(so_far: Column, position: Column) -> Column:
        letter = F.substring(order, position, F.lit(1))
        fails = F.contains(F.col("failed"), letter)
        here = fails & so_far.open

        def weigh(condition: Column, weight: str = "n") -> Column:
            return F.when(condition, F.col(weight)).otherwise(F.lit(0).cast("long"))

        counts = F.struct(
            order.alias("filter_order"), position.alias("step"), weigh(so_far.open & ~fails).alias("kept"),
            weigh(here).alias("removed"), weigh(fails & ~so_far.open).alias("redundant"),
            weigh(F.col("failed") == letter).alias("unique_fails"), weigh(here, "n_good").alias("good_lost"),
            weigh(here, "n_toxic").alias("toxic_lost"))
        return F.struct((so_far.open & ~fails).alias("open"), F.concat(so_far.steps, F.array(counts)).alias("steps"))

    nothing = F.array().cast("array<struct<filter_order:string,step:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))),
                       F.struct(F.lit(True).alias("open"), nothing.alias("steps")), step, lambda end: end.steps)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per ``part``, ``filter_order`` and ``step``: one row each, zeros included.

    ``documents`` needs ``doc_id, text, source``, ``labels`` needs ``doc_id, quality,
    toxic``.  Parts are the sources; NULL and the empty string are one part.  At a step,
    ``kept`` documents passed all filters so far, ``removed`` ones fail here,
    ``redundant`` ones fail here but were removed earlier, ``unique_fails`` fail
    no other filter, and ``good_lost`` and ``toxic_lost`` are the removed ones so
    labelled.  ``shapley`` is what the step's filter removes over all orders.

    A NULL text counts as empty.  A document is good or toxic if any of its label
    rows says so.  Rows that repeat an id and text are counted each time but are
    no copies of one another; rows without an id have no labels and are never
    copies.  No documents give no rows.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    cells = count_failures(documents, labels).select(
        "part", F.inline(F.flatten(F.transform(orders, steps_of))))
    merged = cells.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return merged.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters in all orders over all documents, per source."""
    return audit_filters(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
