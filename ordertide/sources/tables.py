"""Declared schemas of the input tables and a reader that applies them.

Inputs are never schema-inferred: each table is read with the schema below,
so a file whose columns do not fit fails the read instead of silently
changing types downstream.  Ids are 64-bit, positions and flags 32-bit, and
day gaps ``decimal(18,6)`` so sums and means are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAP_TYPE = T.DecimalType(18, 6)
GAP_SUM_TYPE = T.DecimalType(28, 6)

AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", GAP_TYPE),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

# The order-event topic as a broker source exposes it.
ORDER_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The streamed scorer's log: one row per request scored in a batch.
SCORE_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_METRICS = T.StructType([
    T.StructField("version_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("metrics", T.StringType()),
])

# Stored file layout of the topic export: the type column is snake_case there.
_MESSAGE_FILE = T.StructType([
    f if f.name != "timestampType" else T.StructField("timestamp_type", T.IntegerType())
    for f in ORDER_MESSAGES.fields
])

SCHEMAS: dict[str, T.StructType] = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_lines_prior": ORDER_LINES,
    "order_lines_train": ORDER_LINES,
    "order_messages": _MESSAGE_FILE,
    "score_requests": SCORE_REQUESTS,
    "score_log": SCORE_LOG,
    "model_metrics": MODEL_METRICS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    A declared column that the files lack is an error; Spark alone would read
    it as NULL in every row.
    """
    path = table_path(data_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported order topic, with the column names of Spark's Kafka source."""
    return (read_table(spark, data_dir, "order_messages")
            .withColumnRenamed("timestamp_type", "timestampType"))
