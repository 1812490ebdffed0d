"""End-to-end jobs: warehouse build, segment refresh and topic export."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ordertide.plans import warehouse
from ordertide.sources.tables import read_table


def test_build_warehouse_counts_match_the_queries(spark, small_dir, tmp_path):
    inputs = {name: read_table(spark, small_dir, name) for name in warehouse.RAW_TABLES.values()}
    counts = {r.table_name: r.row_count
              for r in warehouse.build_warehouse_at(inputs, str(tmp_path)).collect()}
    assert counts["orders"] == inputs["shop_orders"].count()
    assert counts["order_products_prior"] == inputs["order_lines_prior"].count()
    assert counts["fact_order_line"] == warehouse.fact_order_line(spark, small_dir).count()
    assert counts["churn_dataset"] == warehouse.churn_dataset(spark, small_dir).count()
    assert counts["dim_time"] == warehouse.dim_time(spark, small_dir).count()
    again = {r.table_name: r.row_count
             for r in warehouse.build_warehouse_at(inputs, str(tmp_path)).collect()}
    assert again == counts
