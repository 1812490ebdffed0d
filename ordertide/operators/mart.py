"""Star schema of the order history: dimensions, the order-line fact and the
product reorder report.

Join strategy is left to Catalyst and adaptive execution: the product,
aisle and department dimensions are small and get broadcast when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise
the joins run as sort-merge joins whose skewed partitions (the best-selling
product sits on about a tenth of all lines) are split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import day_part, exact_mean, round_half_up, time_id

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def dim_product(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Each product with its aisle and department names.

    Both joins are left joins, so a product whose aisle or department is
    unknown (or NULL) stays, with a NULL name.  Names are copied as stored.
    """
    return (products.select("product_id", "product_name", "aisle_id", "department_id")
            .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
            .join(departments.select("department_id", "department"), "department_id", "left")
            .select("product_id", "product_name", "aisle", "department"))


def dim_customer(orders: DataFrame) -> DataFrame:
    """Per user: all order rows, and the mean non-null gap to one place.

    The mean is taken on the exact decimal gaps and rounded half away from
    zero (15.25 gives 15.3); it is NULL when the user has no gap.  The
    aggregate is computed partially before the shuffle, so a user with a huge
    number of rows does not overload one task.
    """
    gap = F.col("days_since_prior_order")
    return (orders.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum(gap).alias("_gap_sum"), F.count(gap).alias("_gap_n"))
            .select("user_id", "order_count",
                    round_half_up(exact_mean("_gap_sum", "_gap_n"), 1).alias("avg_gap_days")))


def dim_time(orders: DataFrame) -> DataFrame:
    """The weekday and hour slots observed in orders, with slot key and day part."""
    return (orders.select(F.col("order_dow"), F.col("order_hour_of_day").alias("order_hour"))
            .distinct()
            .select(time_id("order_dow", "order_hour").alias("time_id"),
                    "order_dow", "order_hour", day_part("order_hour").alias("day_part")))


def all_order_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Both line tables stacked; every row is kept, duplicates included."""
    return prior.select(*LINE_COLUMNS).unionByName(train.select(*LINE_COLUMNS))


def fact_order_line(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line of a known order, with the order's user, slot, number and gap.

    An inner equi-join on ``order_id``: lines of unknown or NULL orders drop
    out, orders without lines give nothing, and a repeated order row repeats
    its lines.

    Both sides are dealt by order, and each task looks its lines up in its own orders.
    Order files are so compact that by their size alone all orders could be sent to
    every task, and sorting the lines would take far more memory than these orders.
    """
    o = orders.select("order_id", "user_id", "order_number", "days_since_prior_order",
                      time_id("order_dow", "order_hour_of_day").alias("time_id"))
    return (lines.join(o.hint("shuffle_hash"), "order_id")
            .select("order_id", "user_id", "product_id", "time_id", "order_number",
                    "days_since_prior_order", "add_to_cart_order", "reordered"))


def fact_with_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Star join of the fact with the product dimension; unknown products drop out."""
    return (fact.select("order_id", "user_id", "product_id", "reordered")
            .join(products.select("product_id", "product_name", "aisle", "department"),
                  "product_id")
            .select("order_id", "user_id", "product_id", "reordered",
                    "product_name", "aisle", "department"))


def product_reorder_stats(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases and reorder rate per (product name, aisle).

    Lines are summed per product before the names are joined, so the join sees
    one row per product and a best seller's lines never meet in one task.

    Names are grouped exactly, so different products sharing a name and an
    aisle merge.  The rate is ``100 * reordered lines / lines``, computed as a
    decimal and rounded half away from zero to one place.
    """
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"),
                                                 F.sum("reordered").alias("_reorders"))
    return (per_product.join(products.select("product_id", "product_name", "aisle"), "product_id")
            .groupBy("product_name", "aisle")
            .agg(F.sum("_lines").alias("purchases"), F.sum("_reorders").alias("_reordered"))
            .select("product_name", "aisle", "purchases",
                    round_half_up(F.try_divide(
                        (F.col("_reordered") * 100).cast("decimal(38,0)"),
                        F.col("purchases").cast("decimal(20,0)")), 1).alias("reorder_pct")))


def top_products(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased rows, ties by name then aisle (NULL first).

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so no full sort happens.  The rank
    is then numbered over those ``k`` rows only.
    """
    order = [F.desc("purchases"), F.asc_nulls_first("product_name"), F.asc_nulls_first("aisle")]
    top = stats.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "product_name", "aisle", "purchases", "reorder_pct")
            .orderBy("rank"))


def orders_by_day_part(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Lines, distinct orders and reorder rate per part of the day.

    The time dimension has at most 7 x 24 rows, a bound that makes its
    broadcast safe at any data size.
    """
    joined = fact.select("order_id", "time_id", "reordered").join(
        F.broadcast(times.select("time_id", "day_part")), "time_id")
    return (joined.groupBy("day_part")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("reordered").alias("_reordered"))
            .select("day_part", "lines", "orders",
                    round_half_up(F.try_divide((F.col("_reordered") * 100).cast("decimal(38,0)"),
                                               F.col("lines").cast("decimal(20,0)")), 1).alias("reorder_pct")))
