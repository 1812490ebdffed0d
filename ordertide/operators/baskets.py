"""Which products share baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_baskets(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs of known orders and known products.

    Lines are dealt by order once, which also serves what is then done per order.
    """
    return (lines.select("order_id", "product_id").repartition("order_id").distinct()
            .join(orders.select("order_id"), "order_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi"))


def _dealt(baskets: DataFrame, block: int) -> DataFrame:
    """Each basket's sorted ``products``, once for every ``block`` of them, with the ``places`` of these.

    The blocks are dealt over tasks, so that a wholesale order does not stay in one.
    """
    last = F.size("products")
    blocks = F.explode(F.sequence(F.lit(0), F.floor((last - 1) / block).cast("int")))
    return (baskets.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
            .select("order_id", "products", blocks.alias("block")).repartition("order_id", "block")
            .select("products", F.sequence(F.col("block") * block + 1, F.least((F.col("block") + 1) * block, last)).alias("places")))


def basket_pairs(baskets: DataFrame, block: int = 1000) -> DataFrame:
    """All pairs of products in a basket, once each: ``product_id`` below ``companion_id``.

    A basket is one array, in which each product meets those behind it.
    """
    return (_dealt(baskets, block).select("products", F.explode("places").alias("place"))
            .select(F.element_at("products", F.col("place")).alias("product_id"),
                    F.explode(F.slice("products", F.col("place") + 1, F.size("products"))).alias("companion_id")))


def product_companions(baskets: DataFrame, k: int = 5, block: int = 1000) -> DataFrame:
    """The ``k`` products that overlap most with each product's baskets.

    ``baskets`` holds distinct (order_id, product_id) pairs.  Overlap is the
    number of baskets with both products over the number with at least one;
    equal overlaps go by the smaller companion.  Each pair is counted once, from
    its smaller id, and counts are summed within tasks before they are shuffled.
    """
    # From the baskets as dealt for the pairs, so that they are put together once.
    sizes = (_dealt(baskets, block).select("products", F.explode("places").alias("place"))
             .groupBy(F.element_at("products", F.col("place")).alias("product_id")).agg(F.count(F.lit(1)).alias("size")))
    pairs = (basket_pairs(baskets, block).groupBy("product_id", "companion_id")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    either = F.col("size") + F.col("companion_size") - F.col("orders_together")
    measured = (pairs.join(sizes, "product_id")
                .join(sizes.select(F.col("product_id").alias("companion_id"), F.col("size").alias("companion_size")),
                      "companion_id")
                .select("product_id", "companion_id", "orders_together",
                        (F.col("orders_together") / either).alias("overlap")))
    both_ways = measured.select(F.inline(F.array(
        F.struct("product_id", "companion_id", "orders_together", "overlap"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"),
                 "orders_together", "overlap"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("overlap"), "companion_id")
    return (both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("product_id", "rank", "companion_id", "orders_together", "overlap"))


def repurchase_intervals(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Days until customers buy a product again: ``customers``, ``intervals`` and ``median_days`` per product.

    An interval runs from one order with the product to the customer's next one
    with it, and adds up the gaps of all orders in between; with an unknown gap
    among them it is left out.  Repeated order rows and lines change nothing.

    Lines are dealt by order and then once by customer and product, which serves all
    steps up to the counts per length of interval; only these counts meet per product.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("days_since_prior_order")
    numbers = (orders.select("order_id", "user_id", "order_number", "days_since_prior_order")
               .repartition("user_id").distinct().groupBy("user_id", "order_number")
               .agg(F.coalesce(F.sum(gap), F.lit(0)).alias("days"), F.count_if(gap.isNull()).alias("unknown"),
                    F.collect_set("order_id").alias("order_ids"))
               .select(F.explode("order_ids").alias("order_id"), "user_id", "order_number", F.struct(
                   F.sum("days").over(so_far).alias("days"), F.sum("unknown").over(so_far).alias("unknown")).alias("at")))
    bought = (lines.select("order_id", "product_id").where("product_id is not null").join(numbers, "order_id")
              .select("user_id", "product_id", "order_number", "at").repartition("user_id", "product_id").distinct())
    own = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    intervals = (bought.withColumn("before", F.lag("at").over(own))
                 .where("before is not null and before.unknown = at.unknown"))
    first = F.col("user_id").isNotNull() & (F.row_number().over(own) == 1)
    return (intervals.select("product_id", (F.col("at.days") - F.col("before.days")).cast("double").alias("days"),
                             first.cast("int").alias("first"))
            .groupBy("product_id", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("customers"))
            .groupBy("product_id")
            .agg(F.sum("customers").alias("customers"), F.sum("n").alias("intervals"),
                 F.percentile("days", 0.5, F.col("n")).alias("median_days"))
            .join(products.select("product_id").distinct(), "product_id"))
