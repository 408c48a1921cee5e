import os

import pytest
from pyspark.sql import functions as F

from lojista.operators.graph import connected_components, star_edges
from lojista.operators.matching import best_token_match, containment_pairs, token_scores
from lojista.plans import identity
from tests.oracle import assert_same

CASES = [
    ("name_keys", identity.run_company_name_keys, identity.COMPANY_NAME_KEYS_SQL),
    ("identifier_keys", identity.run_identifier_keys, identity.IDENTIFIER_KEYS_SQL),
    ("module_flags", identity.run_account_module_flags, identity.ACCOUNT_MODULE_FLAGS_SQL),
    ("groups", identity.run_company_groups, identity.COMPANY_GROUPS_SQL),
    ("elect_head", identity.run_elect_head, identity.ELECT_HEAD_SQL),
    ("siblings", identity.run_company_siblings, identity.COMPANY_SIBLINGS_SQL),
    ("survey_match", identity.run_survey_company_match, identity.SURVEY_COMPANY_MATCH_SQL),
    ("ticket_names", identity.run_ticket_company_names, identity.TICKET_COMPANY_NAMES_SQL),
    ("ticket_match", identity.run_ticket_company_match, identity.TICKET_COMPANY_MATCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_identity_reports_match_sql(spark, medium_dir, name, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir)


def test_name_keys_examples(spark):
    df = spark.createDataFrame([("1", "Camélia Modas Ltda"), ("2", "CAMELIA MODAS LTDA"), ("3", "  "),
                                ("4", None)], "company_id string, name string")
    out = {r.company_id: r for r in identity.company_name_keys(df).collect()}
    assert out["1"].strong == "camelia modas" and out["2"].strong == "camelia modas"
    assert out["1"].light == "camelia modas ltda"
    assert out["3"].light is None and out["4"].strong is None


def test_phone_key_example(spark):
    comp = spark.createDataFrame([], "company_id string, tax_id string")
    resp = spark.createDataFrame([(1, "+55 (11) 90000-0001"), (2, "12345")], "account_id bigint, phone string")
    rows = {r.ref: r for r in identity.identifier_keys(comp, resp).collect()}
    assert (rows["1"].phone_digits, rows["1"].phone_key) == ("11900000001", "1900000001")
    assert rows["2"].phone_key is None


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_equal_union_find(spark):
    # A long chain plus a few stars and singletons, ids chosen out of order.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 60)]
    stars = [("s9", "s1"), ("s5", "s1"), ("s7", "s3")]
    nodes = sorted({x for e in chain + stars for x in e} | {"z1", "z2"})
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(chain + stars, "src string, dst string")
    got = {r.node: r.component for r in connected_components(nd, ed, "node").collect()}
    assert got == brute_components(nodes, chain + stars)


def test_groups_block_caps(spark):
    # A and B share a root, B and C an account; 16 others share only an account.
    rows = [("A", 1, "11.111.111/0001-11"), ("B", 2, "11.111.111/0002-22"), ("C", 2, None)]
    rows += [(f"X{i:02d}", 3, None) for i in range(16)]
    comp = spark.createDataFrame(rows, "company_id string, account_id bigint, tax_id string")
    got = {r.company_id: (r.group_id, r.size) for r in identity.company_groups(comp).collect()}
    assert got["A"] == ("A", 3) and got["C"] == ("A", 3)
    assert all(got[f"X{i:02d}"][1] == 1 for i in range(16))


def test_heads_and_siblings_read_groups_once(spark, capsys):
    # One root of account 1 has a main branch, two of account 2 have one, so orders decide there; in account 3 the shortest name does.
    rows = [("A1", 1, "11.111.111/0001-11", "Long name"), ("A2", 1, "11.111.111/0002-11", "B"), ("A3", 1, None, None),
            ("D1", 2, "22.222.222/0001-22", "D"), ("E1", 2, "33.333.333/0001-33", "E"),
            ("F1", 3, None, None), ("F2", 3, None, "Name"), ("F3", 3, None, "Nom"), ("G1", 4, None, "Alone")]
    comp = spark.createDataFrame(rows, "company_id string, account_id bigint, tax_id string, name string")
    orders = spark.createDataFrame([("1", "A2"), ("2", "E1"), ("3", None)], "order_id string, company_id string").select(
        "*", F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("string").alias("payment_status"))
    groups = identity.company_groups(comp)
    found = identity.company_siblings(groups, identity.elect_head(groups, comp, orders), comp)
    # Each join sorts its sides, and one task holds all these buffers at once.
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Join [") == 4
    assert {r.company_id: (r.head_company_id, r.siblings) for r in found.collect()} == {
        "A1": ("A1", ["A3", "A2"]), "A2": ("A1", ["A1", "A3"]), "A3": ("A1", ["A1", "A2"]),
        "D1": ("E1", ["E1"]), "E1": ("E1", ["D1"]),
        "F1": ("F3", ["F3", "F2"]), "F2": ("F3", ["F3", "F1"]), "F3": ("F3", ["F1", "F2"])}


def test_containment_equals_brute_force(spark):
    outer = ["aurora norte", "luz norte", "casa azul", "azul", "loja do sol", "sol", "solar", "maré alta"]
    inner = ["aurora", "luz", "azul", "sol", "norte", "a", "maré", "xyz"]
    o = spark.createDataFrame([(x,) for x in outer], "o string")
    i = spark.createDataFrame([(x,) for x in inner], "i string")
    for k in (2, 3, 5):
        got = {(r.o, r.i) for r in containment_pairs(o, i, "o", "o", "i", "i", k=k).collect()}
        assert got == {(a, b) for a in outer for b in inner if b in a}


def test_token_scores_examples(spark):
    left = spark.createDataFrame([("azul norte",)], "l string")
    right = spark.createDataFrame([("norte verde",), ("nortex verde",), ("azul azul",)], "r string")
    got = {r.r: r.score for r in token_scores(left, right, "l", "l", "r", "r").collect()}
    assert got == {"norte verde": 2, "nortex verde": 1, "azul azul": 4}


def test_subject_names(spark):
    # Subjects invented for the test.
    rows = [("[suporte] NOVA MODAS & CIA | atendente", "NOVA MODAS & CIA"),
            ("Cancelamento: Flor Boutique (pedido de saída)", "Flor Boutique"),
            ("bela boutique - Pagamentos | Téo", "bela boutique"),
            ("Pagamentos - Vitória Jeans", "Vitória Jeans"), (" - Pagamentos | Téo", None)]
    df = spark.createDataFrame(rows, "subject string, want string")
    for r in df.select("want", identity.subject_company_name("subject").alias("got")).collect():
        assert r.got == r.want


def _best_by_brute_force(left, right, min_score):
    """Best right key per left key from all pairs scored in Python."""
    def score(a, b):
        ta = [t for t in a.split(" ") if len(t) >= 3]
        tb = [t for t in b.split(" ") if len(t) >= 3]
        return sum(2 if x == y else 1 if (x.startswith(y) or y.startswith(x)) else 0 for x in ta for y in tb)
    out = {}
    for lk in left:
        cands = [(-score(lk, rk), order, rk) for rk, order in right.items() if score(lk, rk) >= min_score]
        if cands:
            s, _, rk = min(cands)
            out[lk] = (rk, -s)
    return out


@pytest.mark.parametrize("hot", [0, 1, 2, 1000])
def test_best_token_match_equals_brute_force(spark, hot):
    # Made-up names: frequent words ("loja", "moda"), prefixes and repeats.
    left = ["loja moda centro", "moda moda", "loja", "casa bela", "comercio", "com", "bel bela", "xyz", "ab loja"]
    right = {"loja moda": 5, "loja da moda centro": 3, "moda center": 1, "casa bela loja": 2, "comercial casa": 4,
             "loja loja": 6, "bela moda": 7, "comercio moda": 8, "moda": 9, "loja centro": 10}
    ldf = spark.createDataFrame([(k,) for k in left], "l string")
    rdf = spark.createDataFrame(list(right.items()), "r string, o int")
    got = {r.l: (r.r, r.score) for r in best_token_match(ldf, rdf, "l", "l", "r", "r", "o", min_score=2,
                                                          hot_postings=hot).collect()}
    assert got == _best_by_brute_force(left, right, 2)


def test_best_token_match_on_tables(spark, data_root):
    from lojista.functions.text import light_key
    from lojista.plans.identity import ticket_company_names
    from lojista.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "odd"))
    tk = (ticket_company_names(t.tickets).select(light_key("company_name").alias("l"))
          .filter(F.col("l").isNotNull()).distinct())
    ck = (t.companies.select(light_key("name").alias("r"), "company_id").filter(F.col("r").isNotNull())
          .groupBy("r").agg(F.min("company_id").alias("o")))
    left = [r.l for r in tk.collect()]
    right = {r.r: r.o for r in ck.collect()}
    got = {r.l: (r.r, r.score) for r in best_token_match(tk, ck, "l", "l", "r", "r", "o", min_score=2,
                                                          hot_postings=3).collect()}
    assert got == _best_by_brute_force(left, right, 2)


def test_companies_of_one_name_are_one_candidate(spark, monkeypatch):
    most, best = [], identity._best
    monkeypatch.setattr(identity, "_best", lambda cands, *more: (most.append(cands.count()), best(cands, *more))[1])
    companies = spark.createDataFrame([(f"c{i:03}", "Loja Azul" if i % 2 else "Casa Verde Modas") for i in range(300)], "company_id string, name string")
    tickets = spark.createDataFrame([("t1", "Loja Azul"), ("t2", "Casa Verde"), ("t3", "Moda Verde Casa")], "ticket_id string, subject string").withColumns(
        {"modified_at": F.lit(1), "stage_code": F.lit("1")})
    found = {(r.ticket_id, r.company_id, r.tier) for r in identity.ticket_company_match(tickets, companies).collect()}
    assert found == {("t1", "c001", 1), ("t2", "c000", 2), ("t3", "c000", 3)} and max(most) == 3
    accounts = companies.withColumnRenamed("company_id", "account_id")
    assert {tuple(r) for r in identity.survey_company_match(companies.select(F.col("name").alias("company_name")), accounts).collect()} == {
        ("Loja Azul", "c001", 1), ("Casa Verde Modas", "c000", 1)} and max(most) == 3
