import pytest

from lojista.plans import cohorts
from tests.oracle import assert_same

CASES = [
    ("first", cohorts.run_first_full_month_cohort, cohorts.FIRST_FULL_MONTH_COHORT_SQL),
    ("adopters", cohorts.run_new_payment_adopters, cohorts.NEW_PAYMENT_ADOPTERS_SQL),
    ("span", cohorts.run_activity_span, cohorts.ACTIVITY_SPAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cohort_reports_match_sql(spark, medium_dir, name, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir)


def test_milestones_match_sql(spark, medium_dir):
    # The medium table set has few 80-order months, so the rule is checked
    # at a lower threshold as well as at the default.
    df = cohorts.order_milestones(spark.read.parquet(f"{medium_dir}/shop_orders.parquet"),
                                  "2025-01-01", "2026-03-31", 20)
    assert_same(df, cohorts.ORDER_MILESTONES_SQL.replace("80", "20"), medium_dir)
    assert_same(cohorts.run_order_milestones(spark, medium_dir), cohorts.ORDER_MILESTONES_SQL,
                medium_dir, min_rows=0)
