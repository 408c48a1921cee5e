"""Hand-kept sheets, form submissions and free text columns."""

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb
import pytest

from lojista.plans import feedback, profiles, sheets
from lojista.session import output_path, source_tag
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables


def test_control_sheet_with_varied_headers(spark):
    # Sheet rows made up for this test.
    def cells(*pairs):
        return [(number, header, value, None) for number, (header, value) in enumerate(pairs, 1)]

    rows = [(1, cells(("Company*ID", " c1 "), ("MARCAS", "Sol"), (" Mensalidade", "R$ 1.234,90"), ("ETAPA HUB", "novo"))),
            (2, cells(("MENSALIDADE", "1234.5"), ("companyid", "c1"), ("OBS", "veja"), ("Cor", "azul"))),
            (3, cells(("CompanyID", " "), ("Company-Id", "c2"), ("Mensalidade", "isento"))),
            (4, cells(("CompanyID", "c9"), ("MARCAS", "Lua"))), (5, cells(("MARCAS", "Mar"))), (6, []),
            # Cells out of order: the leftmost value counts.
            (7, [(2, "MARCAS", "right", None), (1, "Marcas", "left", None), (3, "CompanyID", "c3", None)])]
    frame = spark.createDataFrame(rows, "row_id long, cells array<struct<col_no:int, header:string, value:string, comment:string>>")
    companies = spark.createDataFrame([("c1",), ("c2",), ("c3",), (None,)], "company_id string")
    found = {r.row_id: tuple(r)[1:] for r in sheets.control_sheet(frame, companies).collect()}
    assert found == {1: ("c1", "Sol", Decimal("1234.90"), "novo", None, "replaced"), 2: ("c1", None, Decimal("1234.50"), None, "veja", None),
                     3: ("c2", None, None, None, None, None), 4: ("c9", "Lua", None, None, None, "unknown_company"),
                     5: (None, "Mar", None, None, None, "no_company"), 6: (None,) * 5 + ("no_company",), 7: ("c3", "left", None, None, None, None)}
    assert [tuple(r) for r in sheets.ignored_headers(frame, sheets.CONTROL_FIELDS).collect()] == [("Cor", 1)]


def test_control_sheet_is_written_in_two_tables(spark, medium_dir):
    loaded = sheets.run_control_sheet_load(spark, medium_dir)
    place = output_path(spark, "control_sheet", source_tag(medium_dir))
    accepted, rejected = (VersionedTable(spark, f"{place}/{name}").read() for name in ("companies", "quarantine"))
    assert "reason" not in accepted.columns and accepted.count() > 10 and rejected.filter("reason is null").isEmpty()
    assert accepted.count() + rejected.count() == loaded.count() == accepted.select("company_id").distinct().count() + rejected.count()


def test_account_feedback(spark):
    # Submissions made up for this test.
    def form(name, product=None, team=None, at=0, field="company"):
        return {"submittedAt": at, "values": [{"name": field, "value": name}, {"name": "product_rating", "value": product}, {"name": "team_rating", "value": team}]}

    twice = form("Sol Moda", "7,5 de 10")
    twice["values"].append({"name": "product_rating", "value": "nota 9"})
    page = json.dumps({"results": [
        form("  SÓL moda", "8", "2"), twice, form("Sol Moda Praia", None, "4"), form("Sol M", "4", field="brand"), form("Outra", "1", "1"), form("Lua", "5"),
        form("Sol Moda", "6", at=-1), form("Sol Moda", "6", at=None), form("loja Teste", "1"), form("Sol Moda", "sem nota"), form(" ", "1"),
        form("Sol Moda Praia e mais muitas palavras", "0"), {"submittedAt": "x"}]})
    documents = spark.createDataFrame([("form_submissions", page), ("form_submissions", page[:99]), ("form_submissions", '{"status": "error"}'), ("other", page)],
                                      "source string, body string")
    accounts = spark.createDataFrame([(2, "Sol Moda"), (1, "sol moda "), (3, "Moda"), (4, None), (5, "Sol Moda Praia Sul"), (6, "teste")], "account_id long, name string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in feedback.account_feedback(documents, accounts).collect()}
    first = dt.date(1970, 1, 1)
    # The unmatched ones are "Outra", "Lua" and the long name, which no account fills to two fifths.
    assert found == {(1, first): (3, 7.0, 2.0, 7.0), (5, first): (1, None, 4.0, 4.0), (None, first): (3, 2.0, 1.0, 2.0),
                     (1, dt.date(1969, 12, 1)): (1, 6.0, None, 6.0), (1, None): (1, 6.0, None, 6.0)}


def test_feedback_names_match_a_nested_loop(spark, medium_dir):
    t = Tables(spark, medium_dir)
    given = [r[0] for r in feedback.submissions(t.landed_documents).select(feedback.light_key("name")).collect()]
    owners = {}
    for key, account in t.accounts.select(feedback.light_key("name"), "account_id").collect():
        if key:
            owners[key] = min(account, owners.get(key, account))

    def owner(name):
        near = [(-len(key), account) for key, account in owners.items() if (key in name or name in key) and min(len(key), len(name)) >= max(5, 0.4 * max(len(key), len(name)))]
        return owners[name] if name in owners else min(near)[1] if near else None

    expected = {}
    for name in given:
        expected[owner(name)] = expected.get(owner(name), 0) + 1
    found = feedback.run_account_feedback(spark, medium_dir).groupBy("account_id").sum("responses").collect()
    assert {r[0]: r[1] for r in found} == expected and len(expected) > 3


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_frequent_values_match_full_counts(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    expected = set()
    for name in profiles.PROFILED:
        source = f"read_parquet('{root}/{name}.parquet')"
        for column, kind, *_ in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall():
            if kind == "VARCHAR":
                expected |= {(name, column, *row) for row in duckdb.sql(
                    f"SELECT {column}, count(*), count(*) / (SELECT count(*) FROM {source}) FROM {source} GROUP BY 1 HAVING count(*) * 100 >= (SELECT count(*) FROM {source})").fetchall()}
    found = [tuple(r) for r in profiles.run_frequent_values(spark, root).collect()]
    assert set(found) == expected and len(found) == len(expected) > 50


def test_frequent_values_among_many_rare_ones(spark):
    # 300,000 values of which only three reach a hundredth, one of them just so.
    rows = spark.range(300_000).selectExpr(
        "case when id < 3000 then 'edge' when id < 5999 then 'below' when id < 12000 then '' when id < 20000 then null else uuid() end as v", "cast(null as string) as empty", "id")
    found = {tuple(r)[:3] for r in profiles.frequent_values(rows).collect()}
    assert found == {("v", "edge", 3000), ("v", "", 6001), ("v", None, 8000), ("empty", None, 300_000)}
    assert profiles.frequent_values(rows.limit(0)).isEmpty()
