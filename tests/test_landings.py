"""Landed documents and sheets, on rows made up for these tests."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from lojista.plans import landings, master, sheets

DOCUMENTS = "document_id bigint, source string, subject string, landed_at timestamp_ntz, http_status int, body string"


def day(n):
    return dt.datetime(2026, 1, n)


def documents(spark, source, *bodies, status=200, subject="x"):
    return spark.createDataFrame([(i, source, subject, day(i + 1), status, b) for i, b in enumerate(bodies)], DOCUMENTS)


def test_newest_ticket_version_wins_and_pages_win_ties(spark):
    def page(*found):
        return json.dumps({"results": [{"id": i, "properties": {"subject": s, "modified": m}} for i, s, m in found]})

    pages = documents(spark, "crm_tickets", page(("1", "new", "2026-01-05T00:00:00Z"), ("2", " ", None), (" ", "no id", None)),
                      page(("1", "old", "2026-01-02T00:00:00Z"), ("3", "tie", "2026-01-03T00:00:00Z")), '{"results": [{"id": "9"', "", '{"error": 1}')
    stored = spark.createDataFrame([("1", "p", "stored", "5", day(1), day(4)), ("3", "p", "stored", "5", day(1), day(3)),
                                    ("2", "p", "stored", "5", day(1), day(1))], "ticket_id string, pipeline string, subject string, "
                                   "stage_code string, created_at timestamp_ntz, modified_at timestamp_ntz")
    versions = landings.ticket_versions(pages)
    got = {r.ticket_id: (r.subject, r.source) for r in landings.merge_tickets(stored, versions.union(versions)).collect()}
    assert got == {"1": ("new", "page"), "2": ("stored", "table"), "3": ("tie", "page")}


def test_status_history_skips_gaps(spark):
    def release(*entries):
        return json.dumps({"companies": [{"id": i, "status": s} for i, s in entries]})

    docs = documents(spark, "published", release(("a", "Active ")), f" const DATA = {release(('a', None), ('b', 'blocked'))} ; ",
                     release(("a", "active")), release(("a", "blocked"), ("a", "deactivated")), "const DATA = {")
    got = sorted(tuple(r) for r in landings.published_status_changes(docs).collect())
    assert got == [("a", day(1), "active", None, 3), ("a", day(4), "deactivated", "active", None), ("b", day(2), "blocked", None, None)]


def test_tenants_without_a_good_answer_fail(spark):
    def answer(*rows):
        return json.dumps({"results": [{"tables": [{"rows": list(rows)}]}]})

    orders = answer({"O[created_at]": "2026-01-02T00:00:00", "[orders]": 3, "[sales]": 10.5}, {"O[created_at]": None, "[orders]": 9})
    usage = answer({"I[day]": "2026-01-03T00:00:00", "[interactions]": 8, "[automated]": 1})
    no_tables = '{"results": [{"tables": []}]}'
    rows = (documents(spark, "dataset_orders", orders, '{"error": {}}', "[", subject="Loja 1 - Assistente ")
            .union(documents(spark, "dataset_interactions", usage, subject="loja 1"))
            .union(documents(spark, "dataset_orders", orders, subject="loja 2"))
            .union(documents(spark, "dataset_orders", no_tables, subject="loja 3"))
            .union(documents(spark, "dataset_interactions", no_tables, subject="loja 3"))
            .union(documents(spark, "dataset_orders", orders, subject="Usage Metrics Model")))
    got = sorted(tuple(r) for r in landings.tenant_usage(rows).collect())
    assert got == [("loja 1", "loaded", 3, Decimal("10.50"), 8, 1, 12.5, dt.date(2026, 1, 3)), ("loja 2", "failed", *[None] * 6),
                   ("loja 3", "empty", 0, Decimal("0.00"), 0, 0, 0.0, None)]


SHEETS = "row_id bigint, workbook string, sheet string, row_no int, cells array<struct<col_no int, header string, value string, comment string>>"


def test_comment_ratings(spark):
    comment = "9 - Loja (SP) centro\n\n8,5 – Aurora-Sul (demorou)\nsem dados\n7 —"
    rows = [(1, "w", "s", 1, [(2, None, "2025", None), (5, None, "2026", None)]), (2, "w", "s", 2, [(4, None, "Março ", None), (2, None, "Janeiro", None)]),
            (3, "w", "s", 4, [(5, None, "8,1", comment), (1, None, " CSAT", None), (3, None, "n/d", "1 - old"), (3, None, "n/d", "6 - Brisa")]),
            (4, "w", "s", 9, [(1, None, "csat", None), (2, None, "1", "1 - lower row")])]
    lines = sheets.comment_lines(spark.createDataFrame(rows, SHEETS))
    got = sorted(tuple(r)[2:9] for r in lines.filter("company is not null").collect())
    assert got == [(3, 1, dt.date(2025, 1, 1), "Brisa", 6.0, None, None), (5, 1, dt.date(2026, 3, 1), "Loja (SP) centro", 9.0, None, 8.1),
                   (5, 3, dt.date(2026, 3, 1), "Aurora-Sul", 8.5, "demorou", 8.1)]
    assert lines.filter("company is null and not blank").count() == 2


def test_fee_comes_from_the_first_source_with_an_amount(spark):
    def row(i, sheet, **cells):
        return i, "w", sheet, i, [(n, h, v, None) for n, (h, v) in enumerate(cells.items(), 1)]

    rows = spark.createDataFrame([
        row(1, "Controle", CompanyID="a", MENSALIDADE="R$ 1.234,90"), row(2, "Controle", MARCAS="BRISA", MENSALIDADE="10.5"),
        row(3, "Controle", CompanyID="c", MENSALIDADE="isento"), row(4, "Planos 01-2026", CNPJ="01.000.000/0001-26", PLANO="Pro", TOTAL="1"),
        row(5, "Planos 022026 ", CNPJ="01000000000126", PLANO="Integração", TOTAL="2"),
        row(6, "Planos 022026 ", CNPJ="01000000000126", PLANO="Pro", TOTAL="3")], SHEETS)
    companies = spark.createDataFrame([("a", None, None), ("b", "Brisa ", None), ("c", None, "01000000000126"), ("d", None, "1"), ("e", None, None)],
                                      "company_id string, name string, tax_id string")
    registry = spark.createDataFrame([("d", Decimal("7.00")), ("e", Decimal("0.00"))], "company_id string, plan_value decimal(18,2)")
    got = {r.company_id: (r.fee and float(r.fee), r.source) for r in sheets.company_fees(companies, rows, registry).collect()}
    assert got == {"a": (1234.9, "control"), "b": (10.5, "control"), "c": (3.0, "price_list"), "d": (7.0, "registry"), "e": (None, "none")}


def test_patches_win_over_registry_and_account(spark):
    companies = spark.createDataFrame([("a", 1, 1, "Own", "1"), ("b", None, 9, " ", None)],
                                      "company_id string, account_id bigint, status_code int, name string, tax_id string")
    accounts = spark.createDataFrame([(1, "Ana", "Partner", "erp")], "account_id bigint, manager string, partner string, integration string")
    registry = spark.createDataFrame([("a", " ", "Listed", "Bia", None, None, "Blocked"), ("b", "2", None, None, None, None, "Blocked")],
                                     "company_id string, tax_id string, name string, manager string, channel string, integration string, status string")
    patches = spark.createDataFrame([(1, "a", " Manager", "Caio", day(2)), (2, "a", "manager", "Davi", day(1)), (3, "a", "manager", " ", day(3)),
                                     (4, "b", "other", "x", day(1))], "patch_id bigint, company_id string, field string, value string, patched_at timestamp_ntz")
    got = sorted(tuple(r) for r in master.company_master(companies, accounts, registry, patches).collect())
    assert got == [("a", 1, "1", "Listed", "Caio", "Partner", "erp", "active", True, True), ("b", None, "2", None, None, None, None, "blocked", True, False)]


def test_brand_matches_agree_with_all_pairs(spark):
    names = ["aurora", "aurora jeans", "aurora jeans sul", "auro", "brisa kids", "brisa", "bris", "luz moda", "luz modas"]
    brands = ["aurora jeans", "aurora jeans norte", "auror", "brisa kids sul", "brisa kids azul", "luz moda", "bris"]

    def best(name):
        near = [b for b in brands if min(len(b), len(name)) >= 5 and (b.startswith(name) or name.startswith(b))]
        return (name, "exact") if name in brands else (min(near, key=lambda b: (-len(b), b)), "prefix") if near else None

    got = master.match_brands(spark.createDataFrame([(n,) for n in names], "key string"), spark.createDataFrame([(b,) for b in brands], "brand_key string"))
    assert {r.key: (r.brand_key, r.match) for r in got.collect()} == {n: best(n) for n in names if best(n)}
