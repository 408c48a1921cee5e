"""The watch list, on companies and orders made up for these tests."""

import datetime as dt
import os

from lojista.plans import watchlist


def test_reasons_and_places(spark):
    def orders(company, *per_month, amount=10.0, canceled=False):
        return [(f"{company}-{m}-{i}", company, dt.datetime(2025, m, 2), dt.datetime(2025, m, 3), amount, "x", True, canceled)
                for m, n in enumerate(per_month, 1) for i in range(n)]

    rows = [*orders("halved", 4, 4, 0, 1, 1, 1), *orders("short", 9, 1, 1), *orders("free", 1, amount=0.0), *orders("cancelled", 11, canceled=True)]
    shop = spark.createDataFrame(rows, "order_id string, company_id string, created_at timestamp_ntz, updated_at timestamp_ntz, "
                                       "amount double, payment_status string, is_paid boolean, is_canceled boolean")
    companies = spark.createDataFrame([("halved", 1, True, "Aurora"), ("short", 1, None, "Brisa"), ("free", 1, False, "Luz"),
                                       ("cancelled", None, True, "Açaí Moda"), ("idle", 9, True, "acai moda")],
                                      "company_id string, account_id bigint, has_integration boolean, name string")
    managers = spark.createDataFrame([(1, "Ana")], "account_id bigint, manager string")
    tickets = spark.createDataFrame([("t", "[x] ACAI MODA sai", "1004", dt.datetime(2025, 1, 1))],
                                    "ticket_id string, subject string, stage_code string, modified_at timestamp_ntz")
    got = {r.company_id: tuple(r)[1:] for r in watchlist.churn_watchlist(companies, managers, shop, tickets).collect()}
    assert got == {"halved": ("Ana", 2, 30, ["drop_50"], 3, 8), "free": ("Ana", 1, 35, ["no_orders", "no_integration"], 0, 0),
                   "cancelled": (None, 1, 45, ["cancellations", "ticket"], 11, 0), "idle": (None, 2, 30, ["ticket"], 0, 0)}
