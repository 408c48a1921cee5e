import datetime as dt
import os

from lojista.plans import quality
from tests.oracle import assert_same


def test_publish_gate_matches_sql(spark, data_root):
    for name in ("sf0.001", "odd"):
        root = os.path.join(data_root, name)
        assert_same(quality.run_publish_gate(spark, root), quality.PUBLISH_GATE_SQL, root, min_rows=5)


def test_gate_fails_on_collapse_and_keeps_previous(spark):
    companies = spark.createDataFrame(
        [("c1", 1, dt.datetime(2025, 1, 1)), ("c2", None, dt.datetime(2025, 2, 1)),
         ("c3", None, dt.datetime(2026, 2, 1))],
        "company_id string, status_code int, created_at timestamp_ntz")
    # Two versions of o1; the later one moves the order after the cutoff.
    orders = spark.createDataFrame(
        [("o1", dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 5), 10.0, None),
         ("o1", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), 99.0, "PAID"),
         ("o2", dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1), None, None)],
        "order_id string, created_at timestamp_ntz, updated_at timestamp_ntz, amount double, payment_status string")
    got = {r.rule: r for r in quality.publish_gate(companies, orders).collect()}
    assert got["status"].level == "fail" and abs(got["status"].fresh_value - 2 / 3) < 1e-9
    assert got["orders"].fresh_value == 2 and got["orders"].previous_value == 2
    assert got["gmv"].fresh_value == 99.0 and got["gmv"].previous_value == 10.0
    assert got["companies"].previous_value == 2
    published = []
    assert not quality.publish_if_passing(quality.publish_gate(companies, orders), lambda: published.append(1))
    assert published == []


def test_gate_has_orders_rule(spark):
    companies = spark.createDataFrame([("c1", 1, dt.datetime(2025, 1, 1))],
                                      "company_id string, status_code int, created_at timestamp_ntz")
    orders = spark.createDataFrame([], "order_id string, created_at timestamp_ntz, updated_at timestamp_ntz, "
                                       "amount double, payment_status string")
    got = {r.rule: r.level for r in quality.publish_gate(companies, orders).collect()}
    assert got["has_orders"] == "fail"
