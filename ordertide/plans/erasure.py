"""Erasing customers who asked to be forgotten from everything that is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.session import checkpoint_root
from ordertide.sources.store import empty_previous, read_stored, refresh_table
from ordertide.streaming import order_stream as stream

#: Stored tables with the column that tells whose rows they are; orders go last, as the lines are found by them.
TABLES = [("raw", "order_products_prior", "order_id"), ("raw", "order_products_train", "order_id"),
          ("mart", "fact_order_line", "user_id"), ("mart", "dim_customer", "user_id"),
          ("ml", "churn_dataset", "user_id"), ("raw", "orders", "user_id")]

#: The customer of a rejected message, whether its number is quoted or not.
PAYLOAD_USER = r'"user_id"[:\s"]*([0-9]+)'


def forget_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Erase ``customers``, given by ``user_id``, from the warehouse and the stream's tables below ``root``.

    Rejected messages that name them go too, and no earlier version of a table
    keeps them.  Returns ``table_name, rows_before, removed, rows_after``; a second
    run removes nothing.  No other job may write below ``root`` meanwhile.
    """
    checkpoint_root(spark)
    customers = customers.select("user_id").where("user_id is not null").distinct().checkpoint()
    own_orders = (read_stored(spark, root, "raw", "orders").join(customers, "user_id", "left_semi")
                  .select("order_id").distinct().checkpoint())
    report = []
    for layer, name, key in TABLES:
        table = read_stored(spark, root, layer, name)
        before = table.count()
        kept = refresh_table(table.join(customers if key == "user_id" else own_orders, key, "left_anti")
                             .select(*table.columns), root, layer, name)
        empty_previous(spark, root, layer, name)
        report.append((name, before, kept.count()))

    before = stream.read_customer_state(spark, root).count()
    stream.forget_in_state(spark, root, customers)
    report.append(("customer_state", before, stream.read_customer_state(spark, root).count()))

    letters = stream.read_dead_letters(spark, root)
    before = letters.count()
    named = letters.select("partition", "offset", F.explode(F.regexp_extract_all("payload", F.lit(PAYLOAD_USER))).alias("user"))
    stream.drop_dead_letters(spark, root, named.join(
        customers.select(F.col("user_id").cast("string").alias("user")), "user", "left_semi"))
    report.append(("dead_letters", before, stream.read_dead_letters(spark, root).count()))
    return spark.createDataFrame([(name, n, n - left, left) for name, n, left in report],
                                 "table_name string, rows_before long, removed long, rows_after long")
