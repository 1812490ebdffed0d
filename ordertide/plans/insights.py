"""Reports for the shop's data team: where buyers lapse, what they buy first, when drift began."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.columns import day_part, round_half_up, utc_day
from ordertide.operators import baskets, drift, mart, scoring
from ordertide.operators.features import FEATURES, churn_dataset
from ordertide.sources.tables import read_table

LAPSE_DAYS = 30


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.all_order_lines(*_tables(spark, data_dir, "order_lines_prior", "order_lines_train"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.dim_product(*_tables(spark, data_dir, "products", "aisles", "departments"))


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and reorder rate per department and part of the day.

    Lines are summed per product and time slot before the product names are
    joined, so a best seller's lines do not meet in one task.
    """
    (orders,) = _tables(spark, data_dir, "shop_orders")
    hour = F.pmod("time_id", F.lit(100))
    per_product = (mart.fact_order_line(_lines(spark, data_dir), orders)
                   .groupBy("product_id", day_part(hour).alias("day_part"))
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("reorders")))
    rate = F.try_divide((F.col("reorders") * 100).cast("decimal(38,0)"), F.col("purchases").cast("decimal(20,0)"))
    return (per_product.join(_products(spark, data_dir).select("product_id", "department"), "product_id")
            .groupBy("department", "day_part")
            .agg(F.sum("lines").alias("purchases"), F.sum("reorders").alias("reorders"))
            .select("department", "day_part", "purchases", round_half_up(rate, 1).alias("reorder_pct")))


def drift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and drift status per UTC day and feature of served requests, to date when drift began."""
    orders, requests = _tables(spark, data_dir, "shop_orders", "score_requests")
    baseline = drift.long_values(churn_dataset(orders), FEATURES)
    valid = scoring.check_scoring_input(requests).where("valid")
    current = (valid.select(utc_day("received_at").alias("day"), *[F.col(f).cast("double").alias(f) for f in FEATURES])
               .unpivot("day", FEATURES, "feature", "value"))
    psi = drift.feature_psi_by(baseline, current, drift.quantile_cuts(baseline), "day")
    return drift.drift_status(psi).select("day", "feature", F.col("rows").alias("requests"), "psi", "status")


def retention_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who return in time, lapse or end after each order number."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    late = F.coalesce(F.col("days_since_prior_order") >= LAPSE_DAYS, F.lit(False))
    steps = (orders.where("user_id is not null and order_number is not null")
             .groupBy("user_id", "order_number").agg(F.max(late).alias("late")))
    following = steps.select("user_id", (F.col("order_number") - 1).alias("order_number"), F.col("late").alias("lapsed"))
    return (steps.select("user_id", "order_number").join(following, ["user_id", "order_number"], "left")
            .groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(~F.col("lapsed")).alias("returned"),
                 F.count_if("lapsed").alias("lapsed"), F.count_if(F.col("lapsed").isNull()).alias("ended"))
            .withColumn("return_rate", F.col("returned") / F.col("customers")))


def first_basket_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of customers by the aisles in their first order."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    customers = churn_dataset(orders).groupBy("user_id").agg(F.max("churn").alias("churn"))
    lowest = orders.groupBy("user_id").agg(F.min("order_number").alias("order_number"))
    baskets = (orders.select("user_id", "order_number", "order_id").join(lowest, ["user_id", "order_number"])
               .join(customers, "user_id").select("order_id", "user_id", "churn").distinct())
    return (_lines(spark, data_dir).select("order_id", "product_id").join(baskets, "order_id")
            .join(_products(spark, data_dir).select("product_id", "aisle"), "product_id")
            .select("user_id", "churn", "aisle").distinct()
            .groupBy("aisle").agg(F.count(F.lit(1)).alias("customers"), F.sum("churn").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between tables that lead nowhere, counted per referring column.

    Each column is counted by value first, so a best seller is one row when the
    values meet the table they refer to.
    """
    def check(table: str, column: str, target: str) -> DataFrame:
        rows, known = _tables(spark, data_dir, table, target)
        by_value = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        known = known.select(F.col(column).alias("known")).distinct()
        return (by_value.join(known, F.col(column) == F.col("known"), "left")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                     F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                     F.coalesce(F.sum(F.when(F.col(column).isNotNull() & F.col("known").isNull(), F.col("n"))),
                                F.lit(0)).alias("unmatched_count"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))

    lines = [check(table, column, target) for table in ("order_lines_prior", "order_lines_train")
             for column, target in (("order_id", "shop_orders"), ("product_id", "products"))]
    return reduce(DataFrame.unionByName, [*lines, check("products", "aisle_id", "aisles"),
                                          check("products", "department_id", "departments")])


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that most often share each product's baskets, for bundles and boxes."""
    orders, products = _tables(spark, data_dir, "shop_orders", "products")
    return baskets.product_companions(baskets.distinct_baskets(_lines(spark, data_dir), orders, products))


def repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until customers buy a product again, to set the delivery interval of its subscription."""
    return baskets.repurchase_intervals(_lines(spark, data_dir), *_tables(spark, data_dir, "shop_orders", "products"))


def score_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds that requests waited for the streamed scorer, per batch."""
    return scoring.request_latency(*_tables(spark, data_dir, "score_log", "score_requests"))
