"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import checkpoint_root


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``embeddings``) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text: ``own_id``, ``text`` and the whole ``row``.

    ``own_id`` differs from row to row.  It is the ``doc_id``, except for the
    second and further texts of one id, which get a hash.
    """
    checkpoint_root(documents.sparkSession)
    mark = F.xxhash64("text")
    repeated = (documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min(mark).alias("first_mark"))
                .where("n_rows > 1").select(F.col("doc_id").alias("repeated_id"), "first_mark").checkpoint())
    # The whole row travels as one column, so its names cannot clash with these.
    rows = documents.select(F.col("doc_id").alias("own_id"), "text", F.struct("*").alias("row"))
    if repeated.isEmpty():
        return rows
    same_id = F.col("own_id") == F.col("repeated_id")
    several = (rows.join(repeated, same_id).groupBy("own_id", "text", "first_mark").agg(F.first("row").alias("row"))
               .select(F.when(mark == F.col("first_mark"), F.col("own_id"))
                       .otherwise(F.xxhash64("own_id", "text")).alias("own_id"), "text", "row"))
    return rows.join(repeated, same_id, "left_anti").union(several)


#: Keys that are broadcast on their own, at most.
HOT_KEYS = 2000


def join_hot_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, in which no key gathers more than its share of rows in one task.

    ``table`` has each key once, with the number ``n`` of its rows.  Keys that hold
    more than one in ``HOT_KEYS`` of all counted rows cannot be more than that many,
    so they are broadcast, and their rows are dealt to tasks by their content.
    """
    bound = (table.agg(F.sum("n")).first()[0] or 0) / HOT_KEYS
    found = F.struct(*[c for c in table.columns if c not in (key, "n")])
    hot = table.where(F.col("n") > bound).select(key, found.alias("hot_row"))
    cold = table.where(F.col("n") <= bound).select(F.col(key).alias("dealt_by"), found.alias("cold_row"))
    dealt_by = F.when(F.col("hot_row").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))
    return (rows.join(F.broadcast(hot), key, "left").withColumn("dealt_by", dealt_by).join(cold, "dealt_by", "left")
            .withColumn("found", F.coalesce("hot_row", "cold_row")).where("found is not null")
            .select(*rows.columns, "found.*"))
