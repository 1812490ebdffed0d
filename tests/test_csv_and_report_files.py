"""CSV exports keep their text; jobs called twice on one folder replace what they wrote."""

import json

import pytest

from ordertide.plans import monitoring, warehouse
from ordertide.sources.store import read_stored, refresh_table

HEADERS = {"departments": "department_id,department", "products": "product_id,product_name,aisle_id,department_id",
           "orders": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order",
           "order_products__prior": "order_id,product_id,add_to_cart_order,reordered",
           "order_products__train": "order_id,product_id,add_to_cart_order,reordered"}
ROWS = {"departments": ["1,pantry"],
        "products": ['1," Jam, ""fine""\nred ",1,1', '2,"",1,1', "3,,9,1", "4,Crème\\,1,1"],
        "orders": ["7,1,prior,1,0,9,", "8,1,train,2,1,10,5.5"],
        "order_products__prior": ["7,1,1,0", "7,2,2,1", "7,3,3,1", "99,1,1,1"],
        "order_products__train": ["8,1,1,1", "8,4,2,0", "8,55,3,0"]}


def _write(folder, **changed):
    # A small shop made up for this test, with awkward product names.
    (folder / "aisles.csv").write_text('aisle_id,aisle\n1,"spreads, sweet"\n')
    for name, header in HEADERS.items():
        (folder / f"{name}.csv").write_text("\n".join([header, *changed.get(name, ROWS[name])]) + "\n")


def test_csv_text_survives_into_the_report(spark, tmp_path):
    _write(tmp_path)
    for _ in range(2):
        found = {(r.product_name, r.aisle): (r.purchases, r.reorder_pct)
                 for r in warehouse.warehouse_from_csv(spark, str(tmp_path), f"{tmp_path}/wh").collect()}
        assert found == {(' Jam, "fine"\nred ', "spreads, sweet"): (2, 50.0), ("", "spreads, sweet"): (1, 100.0),
                         (None, None): (1, 100.0), ("Crème\\", "spreads, sweet"): (1, 0.0)}


def test_csv_row_of_the_wrong_type_fails_the_load(spark, tmp_path):
    _write(tmp_path, orders=["7,one,prior,1,0,9,"])
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        warehouse.warehouse_from_csv(spark, str(tmp_path), f"{tmp_path}/wh")


def test_failed_rewrite_keeps_the_stored_table(spark, tmp_path):
    refresh_table(spark.range(3), str(tmp_path), "mart", "t")
    with pytest.raises(Exception):
        refresh_table(spark.range(5).selectExpr("raise_error('stopped half way') as id"), str(tmp_path), "mart", "t")
    assert read_stored(spark, str(tmp_path), "mart", "t").count() == 3


def test_drift_report_file_is_replaced(spark, small_dir, tmp_path):
    for _ in range(2):
        report = json.loads(monitoring.drift_report(spark, small_dir, str(tmp_path)).first().report)
    kept = [json.loads(line) for f in (tmp_path / "monitoring" / "drift_report").glob("part-*")
            for line in f.read_text().splitlines()]
    assert kept == [report] and len(report["features"]) == 5
