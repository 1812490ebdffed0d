"""Unusual input is rejected with a reason, never read as something else.  All rows are made up."""

import datetime
import json
from decimal import Decimal

import pytest

from ordertide.operators import events, features, registry, scoring
from ordertide.sources import store
from ordertide.sources.tables import ORDER_MESSAGES, ORDERS, read_table

GOOD = {"n_gaps": 3, "gap_mean": 1.5, "gap_std": 0, "gap_max": "2e1", "gap_min": 1}


def test_huge_gaps_are_out_of_range(spark):
    now = datetime.datetime(2026, 6, 1)
    rows = [(b"1", f'{{"user_id": 1, "order_number": 2, "days_since_prior_order": {gap}}}'.encode(), "orders", 0, i, now, 0)
            for i, gap in enumerate(["1e13", "-1e300", "12.5"])]
    found = events.validate_order_events(spark.createDataFrame(rows, ORDER_MESSAGES)).orderBy("offset").collect()
    assert [r.reason for r in found] == ["gap_out_of_range", "gap_out_of_range", None]
    assert found[2].gap == Decimal("12.5")


@pytest.mark.parametrize("body, reason", [
    (json.dumps(GOOD), None),
    (json.dumps(GOOD)[:-1] + ', "x": 1, "x": 2}', None),
    *[(json.dumps(GOOD | {"gap_mean": text}), "invalid_gap_mean") for text in ("3d", "3f", "0x1p3", "NaN", "", True, None)],
    (json.dumps(GOOD) + " tail", "unreadable_body"),
    (json.dumps(GOOD) + ", " + json.dumps(GOOD), "unreadable_body"),
    (json.dumps([GOOD]), "unreadable_body"), ("5", "unreadable_body"), ("null", "unreadable_body"),
    ("", "unreadable_body"), (None, "unreadable_body"), (json.dumps(GOOD)[:-9], "unreadable_body"),
])
def test_request_bodies(spark, body, reason):
    row = scoring.check_scoring_input(spark.createDataFrame([(body,)], "body string")).first()
    assert (row.valid, row.reason) == (reason is None, reason)
    assert row.gap_max == (20.0 if reason is None else None)


@pytest.mark.parametrize("metrics, auc", [
    ('{"auc": 0.7}', 0.7), ("{'auc': 0.7}", None), ('{"auc": 0.7} tail', None), ('{"auc": 0.7, "x": NaN}', None),
    ('{"auc": 0.7', None), (None, None)])
def test_recorded_auc(spark, metrics, auc):
    rows = [(1, datetime.datetime(2026, 1, 1), "s", metrics)]
    found = registry.champion_auc(spark.createDataFrame(
        rows, "version_id long, saved_at timestamp, source string, metrics string")).first()
    assert found.auc == auc


def test_repeated_last_orders_and_missing_users(spark):
    """Customer 1 has two copies of the last order, one with another gap; one row has no customer."""
    rows = [(i, user, "prior", n, 0, 0, None if gap is None else Decimal(gap)) for i, (user, n, gap) in enumerate(
        [(1, 1, None), (1, 2, 10), (1, 2, 10), (1, 3, 16), (1, 4, 30), (1, 4, 29), (None, 1, 5), (2, 1, None), (2, 2, 3)])]
    found = features.churn_dataset(spark.createDataFrame(rows, ORDERS)).orderBy("churn").collect()
    assert [tuple(r) for r in found] == [(1, 3, 12.0, 2.83, 16.0, 10.0, 0), (1, 3, 12.0, 2.83, 16.0, 10.0, 1)]


def test_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "aisle_id long, label string").write.parquet(f"{tmp_path}/aisles.parquet")
    with pytest.raises(ValueError, match="aisle"):
        read_table(spark, str(tmp_path), "aisles")


def test_failed_write_keeps_the_table(spark, tmp_path):
    root = str(tmp_path)
    store.refresh_table(spark.range(3), root, "mart", "t")
    with pytest.raises(Exception):
        store.refresh_table(spark.range(5).selectExpr("raise_error('stopped') as id"), root, "mart", "t")
    assert store.read_stored(spark, root, "mart", "t").count() == 3
    store.refresh_table(spark.range(7), root, "mart", "t")
    assert store.read_stored(spark, root, "mart", "t").count() == 7


def test_unfinished_version_is_never_read_and_old_ones_go(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read_stored(spark, root, "mart", "t")
    for n in range(1, 11):
        # Each version is made from the one before it.
        rows = spark.range(1) if n == 1 else store.read_stored(spark, root, "mart", "t").union(spark.range(1))
        assert store.refresh_table(rows, root, "mart", "t").count() == n
    assert len(list(tmp_path.glob("mart/t/copy_*"))) == 2
    # A write that was stopped after some of its files, before its commit.
    spark.range(4).write.mode("overwrite").parquet(f"{root}/mart/t/copy_a")
    assert store.read_stored(spark, root, "mart", "t").count() == 10
    store.empty_previous(spark, root, "mart", "t")
    assert spark.read.parquet(f"{root}/mart/t/copy_a").count() == 0
    assert store.read_stored(spark, root, "mart", "t").count() == 10
