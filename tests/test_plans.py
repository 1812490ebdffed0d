"""Physical plans stay on the JVM and read only what they need."""

import re

import pytest

from ordertide.operators import baskets, mart
from ordertide.plans import events, monitoring, warehouse
from ordertide.sources.tables import ORDER_LINES, ORDERS

CORE = [warehouse.churn_dataset, warehouse.top_products, warehouse.fact_with_product,
        events.running_customer_state, events.validate_order_events, monitoring.feature_psi,
        monitoring.check_scoring_input]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CORE, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_order_scan_reads_only_the_needed_columns(spark, small_dir):
    plan = _plan(warehouse.churn_dataset(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "order_id" not in scan and "eval_set" not in scan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(order_number)]" in scan


def test_cohort_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(events.order_cohort(spark, small_dir))
    assert "LessThanOrEqual(user_id,200)" in plan


@pytest.fixture
def order_history(spark):
    """Lines and orders of two customers."""
    orders = spark.createDataFrame([(i, i % 2, "prior", 1 + i // 2, 1, 9, None) for i in range(6)], ORDERS)
    return spark.createDataFrame([(i, 7, 1, 0) for i in range(6)], ORDER_LINES), orders


def test_orders_are_not_sent_whole_to_every_task(spark, order_history, tmp_path):
    lines, orders = order_history
    orders.write.parquet(f"{tmp_path}/orders")
    assert "BroadcastHashJoin" not in _plan(mart.fact_order_line(lines, spark.read.parquet(f"{tmp_path}/orders")))


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to every task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_lines_are_not_sorted_to_meet_their_orders(large_tables, order_history):
    lines, orders = order_history
    plan = _plan(mart.orders_by_day_part(mart.fact_order_line(lines, orders), mart.dim_time(orders)))
    assert not re.search(r"Sort \[order_id", plan)


def test_purchases_are_dealt_once_by_customer_and_product(large_tables, order_history):
    lines, orders = order_history
    plan = _plan(baskets.repurchase_intervals(lines, orders, lines.select("product_id")))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\w+, product_id#", plan)) == 1


def test_products_of_a_basket_meet_without_a_join(large_tables, order_history):
    lines, _ = order_history
    plan = _plan(baskets.basket_pairs(lines.select("order_id", "product_id").distinct()))
    assert "Join" not in plan
