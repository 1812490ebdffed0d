"""A warehouse updated by deliveries equals one built at once."""

from collections import Counter

import pytest

from ordertide.plans import warehouse
from ordertide.sources import store
from ordertide.sources.tables import read_table


def test_update_equals_one_build_and_counts_nothing_twice(spark, small_dir, tmp_path, monkeypatch):
    tables = {name: read_table(spark, small_dir, name) for name in warehouse.RAW_TABLES.values()}
    orders, lines = tables["shop_orders"], tables["order_lines_train"]
    first = {n: t for n, t in tables.items() if n != "order_lines_train"} | {"shop_orders": orders.where("order_number < 5")}
    second = {"shop_orders": orders.where("order_number >= 5"), "order_lines_train": lines}
    root = f"{tmp_path}/updated"
    before = warehouse.update_warehouse(spark, first, root)

    # The update breaks off between the raw tables and the mart, and then starts again.
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "derive_tables", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.update_warehouse(spark, second, root)
    for _ in range(2):
        after = warehouse.update_warehouse(spark, {n: t.repartition(3) for n, t in second.items()}, root)

    warehouse.build_warehouse_at(tables, f"{tmp_path}/built")
    layers = dict.fromkeys(warehouse.RAW_TABLES, "raw") | {"churn_dataset": "ml"}
    changes = {r.table_name: r for r in warehouse.table_changes(before, after).collect()}
    assert len(changes) == 11
    for name, table in after.items():
        rows = Counter(map(tuple, table.collect()))
        assert rows == Counter(map(tuple, store.read_stored(spark, f"{tmp_path}/built", layers.get(name, "mart"), name).collect()))
        old = Counter(map(tuple, before[name].collect()))
        r = changes[name]
        assert (r.rows_before, r.removed, r.added, r.rows_after) == (
            old.total(), (old - rows).total(), (rows - old).total(), rows.total())


def test_rows_of_a_table_that_was_not_written_again_are_not_compared(spark, tmp_path):
    store.refresh_table(spark.range(20), str(tmp_path), "raw", "orders")
    first, again = (store.read_stored(spark, str(tmp_path), "raw", "orders") for _ in range(2))

    def changes(after):
        found = warehouse.table_changes({"orders": first}, {"orders": after})
        compared = "hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()
        return compared, [tuple(r) for r in found.collect()]

    assert changes(again) == (False, [("orders", 20, 0, 0, 20)])
    assert changes(again.where("id < 15")) == (True, [("orders", 20, 5, 0, 15)])
    assert changes(store.refresh_table(spark.range(5, 22), str(tmp_path), "raw", "orders")) == (True, [("orders", 20, 5, 2, 17)])
