import datetime as dt
import os
import random

from lojista.plans import adoption
from lojista.plans.sql_common import VALID_ORDERS_CTE
from lojista.plans.subscriptions import plan_change_impact
from tests.oracle import assert_same

TOTALS_SQL = "WITH " + VALID_ORDERS_CTE + """,
v AS (SELECT * FROM valid WHERE created_at < TIMESTAMP '2026-04-01'),
p AS (SELECT account_id, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS gmv,
             count(*) FILTER (WHERE method IN ('pix', 'card'))::BIGINT AS product_orders,
             count(*) FILTER (WHERE nullif(trim(carrier), '') IS NOT NULL)::BIGINT AS freight_orders,
             count(DISTINCT month)::BIGINT AS active_months,
             date_diff('month', min(month), DATE '2026-03-01') + 1 AS span
      FROM v GROUP BY account_id)
SELECT a.account_id, coalesce(p.orders, 0)::BIGINT AS orders, coalesce(p.gmv, 0)::DECIMAL(28,2) AS gmv,
       coalesce(p.product_orders, 0)::BIGINT AS product_orders,
       coalesce(p.freight_orders, 0)::BIGINT AS freight_orders,
       coalesce(p.active_months, 0)::BIGINT AS active_months, coalesce(p.span, 0)::BIGINT AS span
FROM accounts a LEFT JOIN p USING (account_id)"""


def test_panel_totals_match_sql(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = adoption.run_adoption_panel(spark, root).selectExpr(
        "account_id", "orders", "gmv", "product_orders", "freight_orders", "CAST(active_months AS BIGINT) active_months",
        "CAST(size(history) AS BIGINT) AS span")
    assert_same(got, TOTALS_SQL, root)


def test_losses_on_made_up_orders(spark):
    rows = [("o1", 1, dt.datetime(2025, 1, 5), 10.0, "pix", "carrier_one", "whatsapp"),
            ("o2", 1, dt.datetime(2025, 3, 5), 20.0, "boleto", None, "web")]
    orders = spark.createDataFrame(rows, "order_id string, account_id bigint, created_at timestamp_ntz, amount double, "
                                         "payment_method string, carrier string, source string")
    orders = orders.withColumn("updated_at", orders.created_at).withColumn("payment_status", orders.source)
    months = {r.month: r for r in adoption.account_months(orders, "2025-04-01").collect()}
    assert sorted(months) == [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
    feb, mar = months[dt.date(2025, 2, 1)], months[dt.date(2025, 3, 1)]
    assert feb.lost_orders and feb.lost_payments and feb.lost_freight and feb.lost_assistant
    assert not mar.lost_orders and mar.has_orders and not mar.payments
    monthly = {r.month: r for r in adoption.feature_adoption(adoption.account_months(orders, "2025-04-01")).collect()}
    assert monthly[dt.date(2025, 2, 1)].lost_orders == 1


def test_gmv_of_each_plan_matches_a_nested_loop(spark):
    rng, start, end = random.Random(5), dt.date(2025, 1, 1), dt.date(2025, 4, 1)
    day = lambda: start + dt.timedelta(rng.randrange(90))
    items = [(f"i{n:03}", rng.choice(["c1", "c2", "c3"]), rng.choice(["Basic", "basic ", "Pro", " ", None]), rng.choice(["paid", "Canceled "]), day()) for n in range(90)]
    sales = [(n, rng.choice([1, 2]), day(), rng.randrange(1, 90)) for n in range(80)]
    owners = {"c1": 1, "c2": 1, "c3": 2}
    expected = {}
    for account in (1, 2):
        billed = {}
        for invoice, customer, plan, status, due in sorted(items):
            if owners[customer] == account and (plan or "").strip() and status == "paid":
                billed[due] = plan.strip()
        periods = []
        for due, plan in sorted(billed.items()):
            if not periods or periods[-1][1].lower() != plan.lower():
                periods.append((due, plan))
        for (begin, plan), until in zip(periods, [p[0] for p in periods[1:]] + [end]):
            total = sum(amount for _, owner, at, amount in sales if owner == account and begin <= at < until)
            expected.setdefault(account, []).append((begin, plan, round(30 * total / (until - begin).days, 6)))
    orders = spark.createDataFrame([(str(n), account, dt.datetime.combine(at, dt.time(23)), amount) for n, account, at, amount in sales],
                                   "order_id string, account_id long, created_at timestamp_ntz, amount int").selectExpr(
        "*", "created_at as updated_at", "'paid' as payment_status", "'pix' as payment_method", "'web' as source", "'' as carrier")
    sold = plan_change_impact(spark.createDataFrame(items, "invoice_id string, customer_id string, plan string, status string, due_date date"),
                              spark.createDataFrame(list(owners.items()), "customer_id string, account_id long"), orders, "2025-04-01")
    accounts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "account_id long, name string")
    found = {r.account_id: [(*p[:2], round(p[2], 6)) for p in r.plan_gmv] for r in adoption.adoption_panel(accounts, orders, sold, "2025-04-01").collect()}
    assert found == expected | {3: []} and len(expected[1]) > 3
