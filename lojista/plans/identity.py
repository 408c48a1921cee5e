"""Identity resolution: name and identifier keys, module flags, company
groups and their heads, sibling lists, and fuzzy matches of survey and
ticket names to accounts and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.identifiers import digits, phone_digits, phone_key, tax_branch, tax_root
from lojista.functions.text import light_key, squish, strong_key
from lojista.operators.accounts import module_flags
from lojista.operators.graph import connected_components, star_edges
from lojista.operators.matching import best_token_match, containment_pairs, pair_token_scores
from lojista.operators.versions import current_orders, latest_ticket_versions
from lojista.plans.sql_common import CURRENT_ORDERS_CTE
from lojista.session import ensure_checkpoint_dir
from lojista.sources.tables import Tables


def company_name_keys(companies: DataFrame) -> DataFrame:
    """Light and strong match keys of each company name."""
    return companies.select("company_id", "name", light_key("name").alias("light"),
                            strong_key("name").alias("strong"))


def run_company_name_keys(spark: SparkSession, root: str) -> DataFrame:
    return company_name_keys(Tables(spark, root).companies)


COMPANY_NAME_KEYS_SQL = """
WITH k AS (SELECT company_id, name, nullif(trim(lower(strip_accents(name))), '') AS light FROM companies)
SELECT company_id, name, light,
       nullif(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(light, ''), '[^a-z0-9 ]', ' ', 'g'),
              '\\b(ltda|me|eireli|sa|epp|loja|store|oficial)\\b', ' ', 'g'), '\\s+', ' ', 'g')), '') AS strong
FROM k"""


def identifier_keys(companies: DataFrame, responses: DataFrame) -> DataFrame:
    """Digit keys of company tax ids and respondent phones, one row per
    source row."""
    d = digits("tax_id")
    comp = companies.select(F.lit("company").alias("kind"), F.col("company_id").alias("ref"),
                            d.alias("tax_digits"), tax_root(d).alias("root"), tax_branch(d).alias("branch"),
                            F.lit(None).cast("string").alias("phone_digits"),
                            F.lit(None).cast("string").alias("phone_key"))
    resp = responses.select(F.lit("response").alias("kind"), F.col("account_id").cast("string").alias("ref"),
                            F.lit(None).cast("string").alias("tax_digits"), F.lit(None).cast("string").alias("root"),
                            F.lit(None).cast("string").alias("branch"), phone_digits("phone").alias("phone_digits"),
                            phone_key("phone").alias("phone_key"))
    return comp.unionByName(resp)


def run_identifier_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return identifier_keys(t.companies, t.survey_responses)


IDENTIFIER_KEYS_SQL = """
WITH c AS (SELECT company_id, nullif(regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g'), '') AS d FROM companies),
r AS (SELECT account_id, nullif(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), '') AS p0 FROM survey_responses),
r2 AS (SELECT account_id, CASE WHEN length(p0) > 11 AND starts_with(p0, '55') THEN substr(p0, 3) ELSE p0 END AS p FROM r)
SELECT 'company' AS kind, company_id AS ref, d AS tax_digits,
       CASE WHEN length(d) = 14 THEN substr(d, 1, 8) END AS root,
       CASE WHEN length(d) = 14 THEN substr(d, 9, 4) END AS branch,
       NULL::VARCHAR AS phone_digits, NULL::VARCHAR AS phone_key FROM c
UNION ALL
SELECT 'response', CAST(account_id AS VARCHAR), NULL, NULL, NULL, p,
       CASE WHEN length(p) >= 10 THEN right(p, 10) END FROM r2"""


def run_account_module_flags(spark: SparkSession, root: str) -> DataFrame:
    return module_flags(Tables(spark, root).accounts)


ACCOUNT_MODULE_FLAGS_SQL = """
WITH a AS (SELECT account_id, list_transform(string_split(lower(coalesce(modules, '')), ','), lambda x: trim(x)) AS m
           FROM accounts)
SELECT account_id, list_contains(m, 'vendas') AS sales, list_contains(m, 'pagamentos') AS payments,
       list_contains(m, 'frete') AS freight, list_contains(m, 'assistente') AS assistant,
       list_contains(m, 'integracao') AS integration FROM a"""


# ---------------------------------------------------------------- groups

def company_groups(companies: DataFrame, max_root: int = 20, max_account: int = 15) -> DataFrame:
    """Connected components of companies linked by a shared 8-digit tax root
    (tax ids of 14+ digits, root blocks of 2 to ``max_root``) or a shared
    account (blocks of 2 to ``max_account``). Larger blocks add no links.
    ``group_id`` is the smallest company id of the component. The result is
    checkpointed: reports read it several times, also within one stage."""
    d = digits("tax_id")
    base = companies.select("company_id", "account_id",
                            F.when(F.length(d) >= 14, F.substring(d, 1, 8)).alias("root"))
    edges = (star_edges(base, "company_id", "root", 2, max_root)
             .unionByName(star_edges(base, "company_id", "account_id", 2, max_account)))
    comps = connected_components(base, edges, "company_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("company_id", F.col("component").alias("group_id"), "size").checkpoint()


def run_company_groups(spark: SparkSession, root: str) -> DataFrame:
    return company_groups(Tables(spark, root).companies)


COMPANY_GROUPS_CTE = """RECURSIVE
c0 AS (SELECT company_id, account_id, nullif(regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g'), '') AS d FROM companies),
rb AS (SELECT company_id, substr(d, 1, 8) AS r FROM c0 WHERE length(d) >= 14),
rs AS (SELECT r FROM rb GROUP BY r HAVING count(*) BETWEEN 2 AND 20),
ab AS (SELECT company_id, account_id FROM c0 WHERE account_id IS NOT NULL),
a_s AS (SELECT account_id FROM ab GROUP BY account_id HAVING count(*) BETWEEN 2 AND 15),
e AS (SELECT a.company_id AS s, b.company_id AS t FROM rb a JOIN rb b ON a.r = b.r WHERE a.r IN (SELECT r FROM rs)
      UNION
      SELECT a.company_id, b.company_id FROM ab a JOIN ab b ON a.account_id = b.account_id
      WHERE a.account_id IN (SELECT account_id FROM a_s)),
reach(s, t) AS (SELECT company_id, company_id FROM c0
                UNION SELECT reach.s, e.t FROM reach JOIN e ON reach.t = e.s),
grp AS (SELECT s AS company_id, min(t) AS group_id FROM reach GROUP BY s),
groups AS (SELECT company_id, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS size FROM grp)"""

COMPANY_GROUPS_SQL = "WITH " + COMPANY_GROUPS_CTE + "\nSELECT company_id, group_id, size FROM groups"


def _order_counts(orders: DataFrame) -> DataFrame:
    return (current_orders(orders).filter(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(F.count(F.lit(1)).alias("orders")))


def elect_head(groups: DataFrame, companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Head of each group of 2+: the company with branch number 0001 when
    exactly one tax root of the group has one (more orders break ties);
    otherwise most orders, then shortest trimmed name, then company id."""
    d = digits("tax_id")
    info = (companies.select("company_id", F.length(squish("name")).alias("_len"),
                             F.when(F.length(d) >= 14, F.substring(d, 1, 8)).alias("_root"),
                             F.when(F.length(d) >= 14, F.substring(d, 9, 4)).alias("_branch"))
            .join(_order_counts(orders), "company_id", "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0))))
    members = groups.filter(F.col("size") >= 2).join(info, "company_id")
    is_main = F.col("_branch") == "0001"
    main_root = F.when(is_main, F.col("_root"))
    # The least rank wins; one aggregation finds it among all members and among main branches.
    rank = F.struct((-F.col("orders")).alias("_few"), F.col("_len").isNull().alias("_unnamed"), "_len", "company_id")
    best = members.groupBy("group_id").agg(
        F.max("size").alias("size"), F.min(rank).alias("_any"), F.min(F.when(is_main, rank)).alias("_main"),
        (F.min(main_root) == F.max(main_root)).alias("_one_root"))
    return best.select("group_id", F.when(F.col("_one_root"), F.col("_main.company_id"))
                       .otherwise(F.col("_any.company_id")).alias("head_company_id"), "size")


def company_heads(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """The head office of every company; one outside any group is its own."""
    groups = company_groups(companies)
    heads = elect_head(groups, companies, orders).select("group_id", "head_company_id")
    return groups.join(heads, "group_id", "left").select("company_id", F.coalesce("head_company_id", "company_id").alias("head_company_id"))


def run_elect_head(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return elect_head(company_groups(t.companies), t.companies, t.shop_orders)


ELECT_HEAD_CTES = COMPANY_GROUPS_CTE + ",\n" + CURRENT_ORDERS_CTE + """,
n AS (SELECT company_id, count(*) AS orders FROM cur WHERE company_id IS NOT NULL GROUP BY company_id),
info AS (SELECT c.company_id, length(trim(c.name)) AS len,
                CASE WHEN length(c0.d) >= 14 THEN substr(c0.d, 1, 8) END AS root,
                CASE WHEN length(c0.d) >= 14 THEN substr(c0.d, 9, 4) END AS branch,
                coalesce(n.orders, 0) AS orders
         FROM companies c JOIN c0 USING (company_id) LEFT JOIN n USING (company_id)),
m AS (SELECT g.group_id, g.size, i.* FROM groups g JOIN info i USING (company_id) WHERE g.size >= 2),
mr AS (SELECT group_id, count(DISTINCT root) FILTER (WHERE branch = '0001') AS main_roots FROM m GROUP BY group_id),
heads AS (SELECT group_id, company_id AS head_company_id, size FROM (
  SELECT m.*, row_number() OVER (PARTITION BY m.group_id ORDER BY
           coalesce(mr.main_roots = 1 AND m.branch = '0001', false) DESC, m.orders DESC, m.len ASC NULLS LAST,
           m.company_id) AS rn
  FROM m JOIN mr USING (group_id)) WHERE rn = 1)"""

ELECT_HEAD_SQL = "WITH " + ELECT_HEAD_CTES + "\nSELECT group_id, head_company_id, size FROM heads"


def company_siblings(groups: DataFrame, heads: DataFrame, companies: DataFrame) -> DataFrame:
    """For each company of a group of 2+, the other members: the head
    first, then by light name key, then company id."""
    members = (groups.filter(F.col("size") >= 2).join(heads.select("group_id", "head_company_id"), "group_id")
               .join(companies.select("company_id", light_key("name").alias("_key")), "company_id"))
    entry = F.struct((F.col("company_id") != F.col("head_company_id")).alias("_not_head"),
                     F.col("_key").alias("_k"), F.col("company_id").alias("_id"))
    # The members come back out of their group's list, so that nothing is joined with itself.
    lists = members.groupBy("group_id", "head_company_id").agg(F.array_sort(F.collect_list(entry)).alias("_all"))
    return (lists.select("group_id", "head_company_id", "_all", F.explode("_all._id").alias("company_id"))
            .select("company_id", "group_id", "head_company_id",
                    F.transform(F.filter("_all", lambda s: s["_id"] != F.col("company_id")),
                                lambda s: s["_id"]).alias("siblings")))


def run_company_siblings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    groups = company_groups(t.companies)
    return company_siblings(groups, elect_head(groups, t.companies, t.shop_orders), t.companies)


COMPANY_SIBLINGS_SQL = "WITH " + ELECT_HEAD_CTES + """,
mem AS (SELECT g.company_id, g.group_id, h.head_company_id, nullif(trim(lower(strip_accents(c.name))), '') AS k
        FROM groups g JOIN heads h USING (group_id) JOIN companies c USING (company_id) WHERE g.size >= 2)
SELECT a.company_id, a.group_id, a.head_company_id,
       list(b.company_id ORDER BY (b.company_id <> b.head_company_id), b.k ASC NULLS FIRST, b.company_id) AS siblings
FROM mem a JOIN mem b ON a.group_id = b.group_id AND a.company_id <> b.company_id
GROUP BY a.company_id, a.group_id, a.head_company_id"""


# ---------------------------------------------------------------- fuzzy matches

def _best(candidates: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return candidates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def survey_company_match(responses: DataFrame, accounts: DataFrame, min_len: int = 5) -> DataFrame:
    """Survey company names matched to accounts: equal light keys first,
    then containment either way with both keys of ``min_len``+ characters.
    Ties go to the longest account key, then the smallest account id."""
    names = (responses.select("company_name").distinct()
             .withColumn("_nk", light_key("company_name")).filter(F.col("_nk").isNotNull()))
    # Of the accounts with one key only the first can win.
    acc = (accounts.select("account_id", light_key("name").alias("_ak")).filter(F.col("_ak").isNotNull())
           .groupBy("_ak").agg(F.min("account_id").alias("account_id")))
    nkeys = names.select("_nk").distinct()
    akeys = acc.select("_ak").distinct()
    exact = nkeys.join(akeys, nkeys._nk == akeys._ak).select("_nk", "_ak", F.lit(1).alias("tier"))
    contained = (containment_pairs(nkeys, akeys, "_nk", "_nk", "_ak", "_ak", k=min_len, min_inner=min_len)
                 .unionByName(containment_pairs(akeys, nkeys, "_ak", "_ak", "_nk", "_nk", k=min_len,
                                                min_inner=min_len))
                 .filter(F.col("_nk") != F.col("_ak")).distinct()
                 .select("_nk", "_ak", F.lit(2).alias("tier")))
    cands = exact.unionByName(contained).join(acc, "_ak")
    best = _best(cands, "_nk", [F.col("tier").asc(), F.length("_ak").desc(), F.col("account_id").asc()])
    return names.join(best, "_nk").select("company_name", "account_id", F.col("tier").cast("int"))


def run_survey_company_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return survey_company_match(t.survey_responses, t.accounts)


SURVEY_COMPANY_MATCH_SQL = """
WITH n AS (SELECT DISTINCT company_name, nullif(trim(lower(strip_accents(company_name))), '') AS nk
           FROM survey_responses),
a AS (SELECT account_id, nullif(trim(lower(strip_accents(name))), '') AS ak FROM accounts),
c AS (SELECT n.company_name, a.account_id, a.ak,
             CASE WHEN n.nk = a.ak THEN 1 ELSE 2 END AS tier
      FROM n JOIN a ON n.nk = a.ak
           OR (length(n.nk) >= 5 AND length(a.ak) >= 5 AND (contains(n.nk, a.ak) OR contains(a.ak, n.nk))))
SELECT company_name, account_id, tier::INTEGER AS tier FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY tier, length(ak) DESC, account_id) AS rn FROM c)
WHERE rn = 1"""


def subject_company_name(subject: str | Column) -> Column:
    """Company name written in a ticket subject: without a leading ``[..]``
    tag, anything from the first vertical bar, a ``Pagamentos -`` prefix or
    ``- Pagamentos`` suffix, a ``Cancelamento:`` prefix and a parenthesised
    part; trimmed, blank as NULL."""
    s = F.col(subject) if isinstance(subject, str) else subject
    s = F.regexp_replace(s, r"^\s*\[[^\]]*\]\s*", "")
    s = F.regexp_replace(s, r"(?s)\|.*$", "")
    s = F.regexp_replace(s, r"(?i)^\s*pagamentos\s*-\s*", "")
    s = F.regexp_replace(s, r"(?i)\s*-\s*pagamentos\s*$", "")
    s = F.regexp_replace(s, r"(?i)^\s*cancelamento\s*:\s*", "")
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    return F.nullif(squish(s), F.lit(""))


def ticket_company_names(tickets: DataFrame) -> DataFrame:
    return latest_ticket_versions(tickets).select(
        "ticket_id", "subject", subject_company_name("subject").alias("company_name"))


def run_ticket_company_names(spark: SparkSession, root: str) -> DataFrame:
    return ticket_company_names(Tables(spark, root).tickets)


LATEST_TICKETS_CTE = """lt AS (SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY modified_at DESC NULLS LAST,
                               stage_code DESC NULLS LAST, subject DESC NULLS LAST) AS rn_
  FROM tickets) WHERE rn_ = 1)"""

SUBJECT_NAME_SQL = """nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(subject, '^\\s*\\[[^\\]]*\\]\\s*', ''), '\\|.*$', ''), '(?i)^\\s*pagamentos\\s*-\\s*', ''),
    '(?i)\\s*-\\s*pagamentos\\s*$', ''), '(?i)^\\s*cancelamento\\s*:\\s*', ''), '\\([^)]*\\)', '', 'g')), '')"""

TICKET_COMPANY_NAMES_SQL = "WITH " + LATEST_TICKETS_CTE + """
SELECT ticket_id, subject, """ + SUBJECT_NAME_SQL + """ AS company_name FROM lt"""


def ticket_company_match(tickets: DataFrame, companies: DataFrame, min_len: int = 5,
                         min_score: int = 2) -> DataFrame:
    """Each ticket matched to a company by the name in its subject: equal
    keys, then containment (both keys ``min_len``+), then a token score of at
    least ``min_score``. The first tier wins; then the highest token score,
    then the smallest company id. Matching runs on distinct keys, and each tier
    only on those that the tiers before it left without a match."""
    tk = ticket_company_names(tickets).select("ticket_id", light_key("company_name").alias("_tk"))
    ck = companies.select("company_id", light_key("name").alias("_ck")).filter(F.col("_ck").isNotNull())
    # Every tier reads the distinct keys several times; they are staged once
    # on shared storage instead of being rebuilt from the raw tables.
    ensure_checkpoint_dir(tk.sparkSession)
    tkeys = tk.filter(F.col("_tk").isNotNull()).select("_tk").distinct().checkpoint()
    # Distinct company keys with their smallest company id, the tie-break.
    ckeys = ck.groupBy("_ck").agg(F.min("company_id").alias("_first")).checkpoint()
    exact = tkeys.join(ckeys.select("_ck"), tkeys._tk == ckeys._ck).select("_tk", "_ck", F.lit(1).alias("tier"))
    unequal = tkeys.join(exact, "_tk", "left_anti").checkpoint()
    contained = (containment_pairs(unequal, ckeys, "_tk", "_tk", "_ck", "_ck", k=min_len, min_inner=min_len)
                 .unionByName(containment_pairs(ckeys, unequal, "_ck", "_ck", "_tk", "_tk", k=min_len,
                                                min_inner=min_len))
                 .distinct().select("_tk", "_ck", F.lit(2).alias("tier"))).checkpoint()
    apart = unequal.join(contained, "_tk", "left_anti").checkpoint()
    named = exact.unionByName(contained)
    named = named.join(pair_token_scores(named, tkeys, ckeys, "_tk", "_tk", "_ck", "_ck"), ["_tk", "_ck"])
    # The token tier needs only each ticket key's best company key, found
    # without pairing keys that share nothing but frequent words.
    by_tokens = (best_token_match(apart, ckeys, "_tk", "_tk", "_ck", "_ck", "_first", min_score=min_score)
                 .select("_tk", "_ck", F.lit(3).alias("tier"), "score"))
    cands = named.unionByName(by_tokens).join(ckeys.withColumnRenamed("_first", "company_id"), "_ck")
    best = _best(cands, "_tk", [F.col("tier").asc(), F.col("score").desc(), F.col("company_id").asc()])
    return tk.join(best, "_tk").select("ticket_id", "company_id", F.col("tier").cast("int"),
                                       F.col("score").cast("int"))


def run_ticket_company_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ticket_company_match(t.tickets, t.companies)


TICKET_COMPANY_MATCH_SQL = "WITH " + LATEST_TICKETS_CTE + """,
tn AS (SELECT ticket_id, nullif(trim(lower(strip_accents(""" + SUBJECT_NAME_SQL + """))), '') AS tk FROM lt),
ck AS (SELECT company_id, nullif(trim(lower(strip_accents(name))), '') AS ck FROM companies),
tt AS (SELECT tk, unnest(string_split(tk, ' ')) AS w FROM (SELECT DISTINCT tk FROM tn WHERE tk IS NOT NULL)),
ct AS (SELECT ck, unnest(string_split(ck, ' ')) AS w FROM (SELECT DISTINCT ck FROM ck WHERE ck IS NOT NULL)),
sc AS (SELECT tt.tk, ct.ck, sum(CASE WHEN tt.w = ct.w THEN 2 ELSE 1 END) AS score
       FROM tt JOIN ct ON length(tt.w) >= 3 AND length(ct.w) >= 3
                      AND (tt.w = ct.w OR starts_with(tt.w, ct.w) OR starts_with(ct.w, tt.w))
       GROUP BY tt.tk, ct.ck),
pairs AS (SELECT DISTINCT t.tk, c.ck FROM (SELECT DISTINCT tk FROM tn) t, (SELECT DISTINCT ck FROM ck) c
          WHERE t.tk IS NOT NULL AND c.ck IS NOT NULL),
cand AS (SELECT p.tk, p.ck, coalesce(s.score, 0) AS score,
                CASE WHEN p.tk = p.ck THEN 1
                     WHEN length(p.tk) >= 5 AND length(p.ck) >= 5 AND (contains(p.tk, p.ck) OR contains(p.ck, p.tk)) THEN 2
                     WHEN coalesce(s.score, 0) >= 2 THEN 3 END AS tier
         FROM pairs p LEFT JOIN sc s ON s.tk = p.tk AND s.ck = p.ck)
SELECT ticket_id, company_id, tier::INTEGER AS tier, score::INTEGER AS score FROM (
  SELECT tn.ticket_id, ck.company_id, cand.tier, cand.score,
         row_number() OVER (PARTITION BY tn.ticket_id ORDER BY cand.tier, cand.score DESC, ck.company_id) AS rn
  FROM tn JOIN cand ON cand.tk = tn.tk JOIN ck ON ck.ck = cand.ck WHERE cand.tier IS NOT NULL)
WHERE rn = 1"""
