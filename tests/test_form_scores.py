"""Form submissions on landed pages."""

import datetime as dt
import json

from lojista.plans import surveys


def test_form_scores(spark, medium_dir):
    # Submissions made up for this test.
    form = lambda at, *pairs: {"submittedAt": at, "values": [{"name": n, "value": v} for n, v in pairs]}
    page = json.dumps({"results": [
        form(0, ("company", " "), ("brand", " Sol Moda "), ("product_rating", "3"), ("product_rating", "Nota 10"), ("team_rating", "sem nota")),
        form(86_400_000, ("store_name", "Lua"), ("team_rating", "0 - ruim")),
        form(0, ("company", "Loja TESTE"), ("team_rating", "5")), form(0, ("team_rating", "5")), form(0, ("company", "Mar"), ("team_rating", None))]})
    rows = [("form_submissions", page), ("form_submissions", page), ("form_submissions", page[:50]), ("form_submissions", None),
            ("form_submissions", '{"status": "error"}'), ("crm_tickets", page)]
    found = {tuple(r) for r in surveys.form_scores(spark.createDataFrame(rows, "source string, body string")).collect()}
    assert found == {(dt.date(1970, 1, 1), "Sol Moda", 10, None), (dt.date(1970, 1, 2), "Lua", None, 0)}
    assert surveys.run_form_scores(spark, medium_dir).count() > 10
