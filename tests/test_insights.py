"""Reports against plain SQL over the same tables, and the laws that tie them to other jobs."""

import pytest

from compare import assert_same
from ordertide.plans import insights, monitoring, warehouse

RETENTION = """
with steps as (select user_id, order_number, max(coalesce(days_since_prior_order, 0) >= 30) as late
               from shop_orders where user_id is not null and order_number is not null group by all)
select a.order_number, count(*) as customers, count(*) filter (not b.late) as returned,
       count(*) filter (b.late) as lapsed, count(*) filter (b.late is null) as ended,
       count(*) filter (not b.late) / count(*) as return_rate
from steps a left join steps b on a.user_id = b.user_id and b.order_number = a.order_number + 1 group by 1"""

REFERENCES = " union all ".join(
    f"""select '{t}' as table_name, '{c}' as column_name, count(*) as row_count,
        count(*) filter ({c} is null) as null_count,
        count(*) filter ({c} is not null and {c} not in (select {c} from {to} where {c} is not null)) as unmatched_count
        from {t}"""
    for t, c, to in [("order_lines_prior", "order_id", "shop_orders"), ("order_lines_prior", "product_id", "products"),
                     ("order_lines_train", "order_id", "shop_orders"), ("order_lines_train", "product_id", "products"),
                     ("products", "aisle_id", "aisles"), ("products", "department_id", "departments")])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, statement", [
    (insights.retention_by_order_number, RETENTION), (insights.check_references, REFERENCES)])
def test_report_matches_sql(spark, data_root, folder, job, statement):
    assert_same(job(spark, str(data_root / folder)), statement, str(data_root / folder))


def test_departments_cover_all_purchases(spark, small_dir):
    found = insights.reorder_rate_by_department(spark, small_dir).toPandas()
    assert found.purchases.sum() == warehouse.fact_with_product(spark, small_dir).count()
    assert found.reorder_pct.between(0, 100).all() and set(found.day_part) <= {"morning", "afternoon", "evening", "night"}


def test_first_baskets_count_each_customer_once(spark, small_dir):
    found = insights.first_basket_churn(spark, small_dir).toPandas()
    customers = warehouse.churn_dataset(spark, small_dir).select("user_id").distinct().count()
    assert found.customers.max() <= customers and (found.churned <= found.customers).all()


def test_one_period_gives_the_overall_drift(spark, small_dir, monkeypatch):
    by_day = insights.drift_by_period(spark, small_dir).toPandas()
    assert (by_day.psi >= 0).all() and by_day.groupby("day").size().eq(5).all()
    monkeypatch.setattr(insights, "utc_day", lambda c: insights.F.lit("one day"))
    whole = {r.feature: r.psi for r in insights.drift_by_period(spark, small_dir).collect()}
    assert whole == pytest.approx({r.feature: r.psi for r in monitoring.feature_psi(spark, small_dir).collect()})
