from lojista.plans import pricing


def test_lines_and_companies_of_one_name_do_not_multiply(spark, monkeypatch):
    most, best = [], pricing._best
    monkeypatch.setattr(pricing, "_best", lambda cands, *more: (most.append(cands.count()), best(cands, *more))[1])
    name = lambda i: ("Loja Azul", "Casa Verde")[i % 2]
    companies = spark.createDataFrame([(f"c{i}", None, name(i) + " Modas" * (i % 4 > 1)) for i in range(100)], "company_id string, tax_id string, name string")
    lines = spark.createDataFrame([("Precos 01-2026", i, f"{i:014}", name(i), "Mensalidade", i) for i in range(100)],
                                  "sheet string, line_no int, tax_id string, name string, description string, billed_total int")
    found = {(r.company_name, r.tier, r.line_no) for r in pricing.match_plans(companies, lines).collect()}
    assert found == {("Loja Azul", "name", 98), ("Casa Verde", "name", 99), ("Loja Azul Modas", "containment", 98), ("Casa Verde Modas", "containment", 99)}
    assert max(most) == 100
