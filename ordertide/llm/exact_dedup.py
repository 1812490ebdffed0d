"""Exact deduplication of documents that differ at most in white space.

Texts are grouped by a 128-bit hash of their content without white space,
and the bytes themselves are part of the grouping key, so texts that share a
hash but not their bytes stay apart.  Each group keeps its longest original
text, ties to the smallest id.

Copies collapse in the partial aggregate before the shuffle, so a group that
holds a third of the corpus sends one row per map task.  The way back from
groups to documents joins rows of a few dozen bytes, without texts.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import distinct_texts, read_corpus

WHITE_SPACE = " \t\n\x0b\f\r"

# A group's best row is the maximum of one number that orders by length, then
# by smallest id: a decimal stays in Spark's hash aggregate, a struct would
# sort whole texts.
_ID_RANGE = Decimal(10**20)
_LARGEST_ID = Decimal(2**63 - 1)


def _normalised() -> Column:
    return F.translate(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, "")


def find_copies(documents: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """For every document the row of its group that stays.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the text without white space.
    A NULL text counts as empty, and all empty texts form one group.  Rows
    that repeat an id with the same text count as copies of one another and
    share the verdict of that id.
    """
    texts = documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                             _normalised().alias("content"))
    hashed = texts.withColumn("hash", content_hash(F.col("content")))
    rank = (F.col("chars").cast("decimal(10,0)") * F.lit(_ID_RANGE)
            + F.lit(_LARGEST_ID) - F.col("doc_id").cast("decimal(20,0)"))
    groups = (hashed.select("hash", "content", rank.alias("rank"))
              .groupBy("hash", "content")
              .agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size",
                      (F.lit(_LARGEST_ID) - F.col("rank") % F.lit(_ID_RANGE)).cast("long").alias("keep_id")))
    keys = hashed.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    return (keys.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Of rows that repeat an id and its text one stays; different texts of one id
    are judged each on its own.
    """
    rows = distinct_texts(documents)
    gone = (find_copies(rows.select(F.col("own_id").alias("doc_id"), "text"))
            .where("not kept").select(F.col("doc_id").alias("own_id")))
    return rows.join(gone, "own_id", "left_anti").select("row.*")


def copies_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group membership of every document in the corpus."""
    return find_copies(read_corpus(spark, data_dir, "documents"))
