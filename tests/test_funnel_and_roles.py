"""Catalogue funnel and scores by role on made-up rows."""

import datetime as dt
from decimal import Decimal

from lojista.plans import surveys, usage


def test_catalogue_funnel(spark):
    day, later = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 1)
    links = spark.createDataFrame([("a", day), ("a", day), ("b", day), ("b", None), ("c", later)], "company_id string, created_at timestamp_ntz")
    clicks = spark.createDataFrame([("b", day, 6), ("d", later, 1)], "company_id string, at timestamp_ntz, clicks int")
    orders = spark.createDataFrame(
        [(number, company, 1, day, day, "paid", "pix", source, Decimal(amount)) for number, (company, source, amount) in enumerate(
            [("a", " Catalogo", 10), ("b", "catalogo", 5), ("b", "site", 7), ("b", "catalogo", 0), (None, "catalogo", 9)])],
        "order_id int, company_id string, account_id long, created_at timestamp_ntz, updated_at timestamp_ntz, payment_status string, payment_method string, source string, amount decimal(18,2)")
    heads = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "company_id string, head_company_id string")
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert {tuple(r) for r in usage.catalogue_funnel(links, clicks, orders, heads).collect()} == {
        ("a", january, 3, 6, 2, Decimal(15), 2.0, 2 / 6), ("c", february, 1, 0, 0, Decimal(0), 0.0, None), ("d", february, 0, 1, 0, Decimal(0), None, 0.0)}


def test_nps_by_role(spark):
    # Phones and names made up for this test.
    users = spark.createDataFrame([(1, "Ana", "A", "5511900000001"), (2, "Bia", "B", "(11) 90000-0001"), (3, "Caio", "C", "11900000002")],
                                  "user_id int, first_name string, last_name string, phone string")
    roles = spark.createDataFrame([(2, "seller"), (1, "owner")], "user_id int, role string")
    answers = [(10, "11 90000 0001"), (10, "11 90000 0001"), (2, "+5511900000001"), (8, "11900000002"), (0, None), (9, "123"), (None, "11900000002"), (11, None)]
    found = surveys.nps_by_role(users, roles, spark.createDataFrame(answers, "score int, phone string"))
    assert {tuple(r) for r in found.collect()} == {("owner", 3, 2, 1, 33.3), ("no role", 1, 0, 0, 0.0), ("unknown", 2, 1, 1, 0.0)}
