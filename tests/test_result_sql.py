"""Each query with a SQL statement of its result is checked against DuckDB.

Runs over the smallest scale and over the deliberately messy copy of the
tables (NULLs, repeated rows and repeated keys).
"""

import pytest

from compare import assert_same
from ordertide.plans import events, insights, monitoring, warehouse
from ordertide.plans.result_sql import available, result_sql

QUERIES = {name: getattr(module, name) for module, names in {
    warehouse: ["dim_product", "dim_customer", "dim_time", "all_order_lines", "fact_order_line", "fact_with_product",
                "product_reorder_stats", "top_products", "check_primary_keys", "duplicate_order_numbers",
                "mark_last_order", "orders_by_day_part"],
    events: ["order_cohort", "validate_order_events", "running_customer_state", "ingest_counts", "customer_cadence",
             "cadence_segments", "state_quality_gate", "warehouse_row_counts", "backfill_customer_state",
             "ingest_order_stream", "live_segment_counts", "dead_letter_summary"],
    insights: ["product_companions", "score_request_latency"],
    monitoring: ["champion_auc", "promotion_decision", "promotion_history"],
}.items() for name in names}

ORDERED = {"top_products", "promotion_history"}


def test_every_statement_has_a_query():
    assert set(available()) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = data_root / folder
    if not (data_dir / "shop_orders.parquet").exists():
        pytest.skip(f"no tables in {data_dir}")
    assert_same(QUERIES[name](spark, str(data_dir)), result_sql(name), str(data_dir),
                ordered=name in ORDERED)
