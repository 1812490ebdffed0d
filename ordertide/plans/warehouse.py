"""Warehouse jobs and reports over the order history.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
the input tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that
write tables do so below ``root``, or a fresh folder of the shared checkpoint root.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import features as feat
from ordertide.operators import mart
from ordertide.operators import quality
from ordertide.session import run_folder
from ordertide.sources.store import is_noted, load_raw_csv, read_stored, refresh_table, stored_or_none
from ordertide.sources.tables import SCHEMAS, read_table

# Raw layer names of the six order-history inputs.
RAW_TABLES = {"aisles": "aisles", "departments": "departments", "products": "products",
              "orders": "shop_orders", "order_products_prior": "order_lines_prior",
              "order_products_train": "order_lines_train"}


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "shop_orders")


def _lines(spark, data_dir):
    return mart.all_order_lines(read_table(spark, data_dir, "order_lines_prior"),
                                read_table(spark, data_dir, "order_lines_train"))


def _dim_product(spark, data_dir):
    return mart.dim_product(read_table(spark, data_dir, "products"),
                            read_table(spark, data_dir, "aisles"),
                            read_table(spark, data_dir, "departments"))


def _fact(spark, data_dir):
    return mart.fact_order_line(_lines(spark, data_dir), _orders(spark, data_dir))


def _fact_products(spark, data_dir):
    return mart.fact_with_product(_fact(spark, data_dir), _dim_product(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with aisle and department names; unknown references kept."""
    return _dim_product(spark, data_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: order rows and mean gap to one place."""
    return mart.dim_customer(_orders(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed weekday and hour slots with key and day part."""
    return mart.dim_time(_orders(spark, data_dir))


def all_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and train lines stacked."""
    return _lines(spark, data_dir)


def fact_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of known orders with user, slot, order number and gap."""
    return _fact(spark, data_dir)


def fact_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines of known products with product names."""
    return _fact_products(spark, data_dir)


def product_reorder_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and reorder rate per (product name, aisle)."""
    return mart.product_reorder_stats(_fact(spark, data_dir), _dim_product(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling (product name, aisle) rows."""
    return mart.top_products(product_reorder_stats(spark, data_dir))


def orders_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders and reorder rate per part of the day."""
    return mart.orders_by_day_part(_fact(spark, data_dir), mart.dim_time(_orders(spark, data_dir)))


def mark_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with the customer's highest order number."""
    return feat.mark_last_order(_orders(spark, data_dir))


def history_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-carrying rows before each customer's last order."""
    return feat.history_orders(feat.mark_last_order(_orders(spark, data_dir)))


def history_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer gap statistics over the history rows."""
    return feat.history_gap_stats(feat.history_orders(feat.mark_last_order(_orders(spark, data_dir))))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label from the gap before each customer's last order."""
    return feat.churn_labels(feat.mark_last_order(_orders(spark, data_dir)))


def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled churn dataset."""
    return feat.churn_dataset(_orders(spark, data_dir))


def complete_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn dataset rows with every feature and the label."""
    return feat.complete_training_rows(feat.churn_dataset(_orders(spark, data_dir)))


def duplicate_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers held by more than one row of a customer."""
    return quality.duplicate_order_numbers(_orders(spark, data_dir))


def _dimension_keys(dims: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str]]:
    return {"dim_product": (dims["dim_product"], "product_id"),
            "dim_customer": (dims["dim_customer"], "user_id"),
            "dim_time": (dims["dim_time"], "time_id")}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension key values that are NULL or repeated."""
    orders = _orders(spark, data_dir)
    return quality.check_primary_keys(_dimension_keys({
        "dim_product": _dim_product(spark, data_dir),
        "dim_customer": mart.dim_customer(orders),
        "dim_time": mart.dim_time(orders)}))


def _counts(written: dict[str, DataFrame]) -> DataFrame:
    parts = [table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, table in written.items()]
    return reduce(DataFrame.unionByName, parts)


def load_raw(inputs: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the six inputs as the raw layer; returns the written tables by name."""
    return {raw_name: refresh_table(inputs[source], root, "raw", raw_name) for raw_name, source in RAW_TABLES.items()}


def derive_tables(raw: dict[str, DataFrame], root: str, note: str = "") -> dict[str, DataFrame]:
    """Write the mart and ML layers from the stored raw tables; returns the written tables by name.

    A ``note`` is kept with each table's commit; the churn dataset comes last.
    """
    orders = raw["orders"]
    dims = {"dim_product": mart.dim_product(raw["products"], raw["aisles"], raw["departments"]),
            "dim_customer": mart.dim_customer(orders),
            "dim_time": mart.dim_time(orders)}
    quality.require_unique_keys(_dimension_keys(dims))
    lines = mart.all_order_lines(raw["order_products_prior"], raw["order_products_train"])
    facts = dims | {"fact_order_line": mart.fact_order_line(lines, orders)}
    return {name: refresh_table(table, root, "mart", name, note) for name, table in facts.items()} | {
        "churn_dataset": refresh_table(feat.churn_dataset(orders), root, "ml", "churn_dataset", note)}


def build_warehouse_at(inputs: dict[str, DataFrame], root: str) -> DataFrame:
    """Rebuild the raw, mart and ML layers below ``root`` from the six inputs.

    The raw copies are written first and every later table is built from
    them, so the build reads each input once.  Dimension keys are checked
    before any mart table is replaced: a NULL or repeated key raises
    ``QualityError`` and leaves the previous mart in place.  Stream state and
    dead letters live in another layer and are not touched.  Returns one row
    per written table with its row count.
    """
    raw = load_raw(inputs, root)
    return _counts(raw | derive_tables(raw, root))


def build_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse from the tables in ``data_dir``, below ``root`` or a fresh folder."""
    inputs = {name: read_table(spark, data_dir, name) for name in RAW_TABLES.values()}
    return build_warehouse_at(inputs, root or run_folder(spark, "warehouse"))


def _delivery_mark(delivery: dict[str, DataFrame]) -> str:
    """A text that equal deliveries share, in whatever order their rows come."""
    content = F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    parts = [(name, *table.agg(F.count(F.lit(1)), content).first()) for name, table in sorted(delivery.items())]
    return hashlib.md5(repr(parts).encode()).hexdigest()


def update_warehouse(spark: SparkSession, delivery: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Add a delivery of any of the six inputs to the warehouse below ``root``; returns its tables by name.

    A delivery that was loaded before changes nothing.  Every table's commit notes
    the delivery, so an update that broke off goes on where it stopped and adds no
    row twice.  Rows repeated within a delivery are kept.  The first delivery
    builds the warehouse; the mart and ML layers are made anew each time.
    """
    mark, raw = _delivery_mark(delivery), {}
    for name, source in RAW_TABLES.items():
        table = stored_or_none(spark, root, "raw", name)
        if table is None:
            table = refresh_table(delivery.get(source, spark.createDataFrame([], SCHEMAS[source])), root, "raw", name, mark)
        elif source in delivery and not is_noted(spark, root, "raw", name, mark):
            table = refresh_table(table.unionByName(delivery[source]), root, "raw", name, mark)
        raw[name] = table
    if not is_noted(spark, root, "ml", "churn_dataset", mark):
        return raw | derive_tables(raw, root, mark)
    marts = ("dim_product", "dim_customer", "dim_time", "fact_order_line")
    return raw | {name: read_stored(spark, root, "mart", name) for name in marts} | {
        "churn_dataset": read_stored(spark, root, "ml", "churn_dataset")}


def _same_version(before: DataFrame, after: DataFrame) -> bool:
    """Whether both read the same files in the same way."""
    files = sorted(before.inputFiles())
    return bool(files) and files == sorted(after.inputFiles()) and before.sameSemantics(after)


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table the rows ``removed`` and ``added`` between two versions, repeated rows counted each time.

    A table that no update has written since is only counted.
    """
    def changes(name: str) -> DataFrame:
        if _same_version(before[name], after[name]):
            rows, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
            return after[name].agg(rows.alias("rows_before"), none.alias("removed"), none.alias("added"),
                                   rows.alias("rows_after")).select(F.lit(name).alias("table_name"), "*")
        columns = after[name].columns
        sides = before[name].select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionAll(
            after[name].select(*columns, F.lit(0), F.lit(1)))
        moved = F.col("_after") - F.col("_before")
        per_row = sides.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
        return per_row.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(c) for n, c in (
            (F.col("_before"), "rows_before"), (F.greatest(-moved, F.lit(0)), "removed"),
            (F.greatest(moved, F.lit(0)), "added"), (F.col("_after"), "rows_after"))]
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [changes(name) for name in after])


def load_raw_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the six inputs with declared schemas, store them raw, report row counts."""
    inputs = {name: read_table(spark, data_dir, name) for name in RAW_TABLES.values()}
    root = root or run_folder(spark, "raw")
    return _counts(load_raw(inputs, root))


def warehouse_from_csv(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Build the warehouse below ``root`` from the shop's six CSV exports.

    Returns purchases and reorder rate per product, read from the new tables.
    """
    build_warehouse_at(load_raw_csv(spark, csv_dir), root)
    return mart.product_reorder_stats(read_stored(spark, root, "mart", "fact_order_line"),
                                      read_stored(spark, root, "mart", "dim_product"))
