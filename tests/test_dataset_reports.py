"""Reports over the churn dataset and the shop's baskets against plain Python or SQL."""

import json
from collections import Counter, defaultdict
from statistics import median

import pytest

from compare import assert_same
from ordertide.operators import baskets, mart
from ordertide.operators.features import FEATURES, complete_training_rows
from ordertide.plans import insights, monitoring, warehouse
from ordertide.sources.tables import ORDER_LINES, ORDERS, PRODUCTS

LINES = """lines as (select l.*, o.user_id, o.order_number, o.order_hour_of_day as hour
  from (from order_lines_prior union all from order_lines_train) l join shop_orders o using (order_id))"""

DEPARTMENTS = f"""with {LINES}
select department, case when hour between 5 and 11 then 'morning' when hour between 12 and 17 then 'afternoon'
       when hour between 18 and 22 then 'evening' else 'night' end as day_part, count(*) as purchases,
       round(100 * sum(reordered)::decimal(30, 6) / count(*), 1)::double as reorder_pct
from lines join products using (product_id) left join departments using (department_id) group by all"""


def test_departments_match_sql(spark, small_dir):
    assert_same(insights.reorder_rate_by_department(spark, small_dir), DEPARTMENTS, small_dir)


def test_first_baskets_match_a_loop(spark, small_dir):
    churn = {}
    for r in warehouse.churn_dataset(spark, small_dir).collect():
        churn[r.user_id] = max(r.churn, churn.get(r.user_id, 0))
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet").collect()
    lowest = {}
    for o in orders:
        lowest[o.user_id] = min(o.order_number, lowest.get(o.user_id, o.order_number))
    first = {o.order_id: o.user_id for o in orders if o.order_number == lowest[o.user_id] and o.user_id in churn}
    aisle = {r.product_id: r.aisle for r in warehouse.dim_product(spark, small_dir).collect()}
    buyers = defaultdict(set)
    for line in warehouse.all_order_lines(spark, small_dir).collect():
        if line.order_id in first and line.product_id in aisle:
            buyers[aisle[line.product_id]].add(first[line.order_id])
    expected = {a: (len(u), sum(churn[i] for i in u)) for a, u in buyers.items()}
    found = insights.first_basket_churn(spark, small_dir).collect()
    assert {r.aisle: (r.customers, r.churned) for r in found} == expected
    assert all(r.churn_rate == r.churned / r.customers for r in found)


def test_dataset_summaries_agree_with_its_rows(spark, small_dir):
    rows = warehouse.churn_dataset(spark, small_dir).collect()
    size, churned = Counter(r.churn for r in rows), sum(r.churn for r in rows)
    balance = monitoring.class_balance(spark, small_dir).collect()
    assert [tuple(r) for r in balance] == [(c, size[c], len(rows), pytest.approx(churned / len(rows))) for c in sorted(size)]
    assert [r.user_id for r in monitoring.preview_rows(spark, small_dir).collect()] == sorted(r.user_id for r in rows)[:5]

    whole = monitoring.churn_exploration(spark, small_dir).collect()
    assert {(r.churn, r.value) for r in whole if r.section == "balance"} == {(c, float(n)) for c, n in size.items()}
    parts = {"histogram": monitoring.class_histogram(spark, small_dir).select("churn", "density", "bin_start"),
             "correlation": monitoring.label_correlations(spark, small_dir).selectExpr(
                 "cast(null as int)", "correlation", "cast(rank as double)")}
    for name, part in parts.items():
        assert Counter((r.churn, r.value, r.extra) for r in whole if r.section == name) == Counter(map(tuple, part.collect()))


def test_rows_with_a_missing_value_are_no_training_rows(spark, small_dir):
    schema = ", ".join(f"{c} double" for c in FEATURES) + ", user_id long, churn int"
    rows = [tuple(None if i == gap else 1 for i in range(7)) for gap in range(8)]
    rows = [(*[None if v is None else float(v) for v in r[:5]], *r[5:]) for r in rows]
    # Without a user id a row is still complete: the model does not read it.
    kept = complete_training_rows(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.user_id is None for r in kept) == [False, True]
    assert warehouse.complete_training_rows(spark, small_dir).count() == warehouse.churn_dataset(spark, small_dir).count()


def test_monitoring_reports_what_the_parts_say(spark, small_dir, tmp_path):
    found = {r.feature: r for r in monitoring.monitor_feature_drift(spark, small_dir, str(tmp_path)).collect()}
    statuses = {r.feature: r.status for r in monitoring.drift_status(spark, small_dir).collect()}
    verdict = monitoring.drift_verdict(spark, small_dir).first()
    assert {f: r.status for f, r in found.items()} == statuses and set(statuses) == set(FEATURES)
    assert {(r.overall, r.recommendation) for r in found.values()} == {tuple(verdict)}
    report = json.loads(spark.read.text(f"{tmp_path}/monitoring/drift_report").first().value)
    assert {f: v["status"] for f, v in report["features"].items()} == statuses


def test_intervals_match_a_loop(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("shop_orders", "products")]
    orders, known = {tuple(r) for r in tables[0].collect()}, {r.product_id for r in tables[1].collect()}
    gaps, order_of = defaultdict(lambda: defaultdict(list)), {}
    for o in orders:
        gaps[o[1]][o[3]].append(o[6])
        order_of[o[0]] = (o[1], o[3])
    bought = defaultdict(set)
    for line in warehouse.all_order_lines(spark, small_dir).collect():
        if line.order_id in order_of and line.product_id in known:
            bought[order_of[line.order_id][0], line.product_id].add(order_of[line.order_id][1])
    days = defaultdict(list)
    for (user, product), numbers in bought.items():
        numbers = sorted(numbers)
        for first, second in zip(numbers, numbers[1:]):
            between = [g for n, each in gaps[user].items() if first < n <= second for g in each]
            if None not in between:
                days[product].append((user, sum(between)))
    expected = {p: (len({u for u, _ in d}), len(d), pytest.approx(float(median(x for _, x in d)))) for p, d in days.items()}
    found = {r.product_id: tuple(r)[1:] for r in insights.repurchase_interval(spark, small_dir).collect()}
    assert found == expected


def test_unknown_gap_hides_its_interval_only(spark):
    orders = spark.createDataFrame([(n, 1, "prior", n, 0, 0, None) for n in (1, 3)], ORDERS).union(
        spark.createDataFrame([(n, 1, "prior", n, 0, 0, None) for n in ()], ORDERS)).union(
        spark.sql("select id, 1L, 'prior', cast(id as int), 0, 0, cast(id as decimal(18,6)) from values (2L), (4L), (5L), (5L) t(id)"))
    lines = spark.createDataFrame([(n, p, 1, 0) for n, p in [(1, 7), (2, 7), (4, 7), (5, 7), (5, 7), (2, 8), (9, 7)]], ORDER_LINES)
    products = spark.createDataFrame([(7, "jam", 1, 1), (None, "lost", 1, 1)], PRODUCTS)
    found = baskets.repurchase_intervals(mart.all_order_lines(lines, lines), orders, products).collect()
    assert [tuple(r) for r in found] == [(7, 1, 2, 3.5)]


def test_wholesale_baskets_meet_block_by_block(spark):
    rows = [(1, p) for p in range(40)] + [(2, p) for p in range(0, 40, 3)] + [(3, 5), (4, 5), (4, 6)]
    frame = spark.createDataFrame(rows, "order_id long, product_id long")
    expected = Counter((p, q) for o, p in rows for o2, q in rows if o == o2 and p < q)
    for block in (1, 7, 1000):
        assert Counter(map(tuple, baskets.basket_pairs(frame, block).collect())) == expected
    assert (sorted(map(tuple, baskets.product_companions(frame, block=7).collect()))
            == sorted(map(tuple, baskets.product_companions(frame).collect())))
