"""Edge cases of the order history: thresholds, NULL gaps, rounding, star joins."""

from decimal import Decimal

import pytest

from ordertide.functions.columns import day_part
from ordertide.operators import events, features, mart
from ordertide.sources.tables import ORDER_LINES, ORDERS

# Gaps per user in order-number order; NULL is a first order or a missing gap.
HISTORIES = {
    1: [None, 7, 14, 10, 30],
    2: [None, 5, 5, 29],
    3: [None, 10, 30],
    4: [None],
    5: [None, 20, 30, None],
    6: [None, 30, 30, 30],
    7: [None, 10],
}


@pytest.fixture(scope="module")
def orders(spark):
    rows = []
    order_id = 100
    for user, gaps in HISTORIES.items():
        for n, gap in enumerate(gaps, start=1):
            order_id += 1
            rows.append((order_id, user, "prior", n, 1, 10, None if gap is None else Decimal(gap)))
    return spark.createDataFrame(rows, ORDERS)


def test_dim_customer_counts_and_rounds_half_up(orders):
    got = {r.user_id: (r.order_count, r.avg_gap_days) for r in mart.dim_customer(orders).collect()}
    assert got == {1: (5, 15.3), 2: (4, 13.0), 3: (3, 20.0), 4: (1, None), 5: (4, 25.0),
                   6: (4, 30.0), 7: (2, 10.0)}


def test_churn_dataset_features_and_labels(orders):
    got = {r.user_id: (r.n_gaps, r.gap_mean, r.gap_std, r.gap_max, r.gap_min, r.churn)
           for r in features.churn_dataset(orders).collect()}
    assert got == {1: (3, 10.33, 2.87, 14.0, 7.0, 1), 2: (2, 5.0, 0.0, 5.0, 5.0, 0),
                   5: (2, 25.0, 5.0, 30.0, 20.0, 0), 6: (2, 30.0, 0.0, 30.0, 30.0, 1)}


def test_fused_dataset_equals_composed_steps(orders, spark):
    # A repeated last order (two copies, different gaps) and a repeated history row.
    extra = spark.createDataFrame([(900, 1, "prior", 5, 1, 10, Decimal(3)),
                                   (901, 2, "prior", 2, 1, 10, Decimal(5))], ORDERS)
    data = orders.unionByName(extra)
    marked = features.mark_last_order(data)
    stats = features.history_gap_stats(features.history_orders(marked))
    labels = features.churn_labels(marked)
    composed = (stats.where("n_gaps >= 2").join(labels.drop("last_gap"), "user_id")
                .select(*features.DATASET_COLUMNS))
    fused = features.churn_dataset(data)
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, composed.collect()))
    assert fused.where("user_id = 1").count() == 2


def test_cadence_segments_on_unrounded_mean(orders):
    state = events.running_customer_state(events.backfill_events(orders), gap="gap")
    got = {r.user_id: r.segment for r in events.cadence_segments(state).collect()}
    assert got == {1: "regular", 2: "regular", 3: "regular", 5: "regular", 6: "at_risk",
                   7: "frequent"}
    summary = {r.segment: r.customer_count for r in events.segment_summary(state).collect()}
    assert summary == {"regular": 4, "at_risk": 1, "frequent": 1}


def test_day_parts(spark):
    hours = [4, 5, 11, 12, 17, 18, 22, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r.p for r in df.select(day_part("h").alias("p")).collect()]
    assert got == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "night", "night"]


def test_star_joins_keep_and_drop_the_right_rows(spark):
    products = spark.createDataFrame([(1, "pan", 10, 1), (2, "lid", 99, None)],
                                     "product_id long, product_name string, aisle_id long, department_id long")
    aisles = spark.createDataFrame([(10, "cookware")], "aisle_id long, aisle string")
    departments = spark.createDataFrame([(1, "kitchen")], "department_id long, department string")
    dim = {r.product_id: (r.aisle, r.department)
           for r in mart.dim_product(products, aisles, departments).collect()}
    assert dim == {1: ("cookware", "kitchen"), 2: (None, None)}

    orders = spark.createDataFrame([(1, 7, "prior", 1, 0, 9, None)], ORDERS)
    prior = spark.createDataFrame([(1, 1, 1, 0), (2, 1, 1, 0), (1, 3, 2, 1)], ORDER_LINES)
    train = spark.createDataFrame([(1, 1, 1, 0)], ORDER_LINES)
    lines = mart.all_order_lines(prior, train)
    assert lines.count() == 4
    fact = mart.fact_order_line(lines, orders)
    assert fact.count() == 3
    assert {r.time_id for r in fact.collect()} == {9}
    star = mart.fact_with_product(fact, mart.dim_product(products, aisles, departments))
    assert star.count() == 2


def test_csv_reads_doubled_quotes_and_fails_on_bad_rows(spark, tmp_path):
    from ordertide.sources.store import load_raw_csv
    (tmp_path / "products.csv").write_text(
        'product_id,product_name,aisle_id,department_id\n1,"5"" pan, big",2,3\n2,,4,\n')
    for name in ["aisles", "departments", "orders", "order_products__prior", "order_products__train"]:
        (tmp_path / f"{name}.csv").write_text("x\n")
    tables = load_raw_csv(spark, str(tmp_path))
    rows = tables["products"].orderBy("product_id").collect()
    assert rows[0].product_name == '5" pan, big'
    assert rows[1].product_name is None and rows[1].department_id is None
    (tmp_path / "products.csv").write_text("product_id,product_name,aisle_id,department_id\nx,a,1,1\n")
    with pytest.raises(Exception):
        load_raw_csv(spark, str(tmp_path))["products"].collect()


def test_top_products_break_ties_by_name_then_aisle_nulls_first(spark):
    stats = spark.createDataFrame(
        [("b", "x", 5, 1.0), (None, "x", 5, 2.0), ("a", None, 5, 3.0), ("a", "y", 5, 4.0),
         ("z", "z", 9, 5.0)] + [(f"p{i}", "q", 1, 0.0) for i in range(10)],
        "product_name string, aisle string, purchases long, reorder_pct double")
    got = [(r.rank, r.product_name, r.aisle) for r in mart.top_products(stats).collect()]
    assert got[:5] == [(1, "z", "z"), (2, None, "x"), (3, "a", None), (4, "a", "y"), (5, "b", "x")]
    assert len(got) == 10 and [r[0] for r in got] == list(range(1, 11))
