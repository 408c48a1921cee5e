"""The customer view: one wide row per company, published behind a gate.

Every source is first reduced to at most one row per company (or per
account) and then left-joined onto the company spine, so the wide row never
multiplies: orders give KPIs, payment mix, first and last order and the
monthly and weekly series; invoices give plan, fee and billing totals;
freight, surveys and tickets add cost, NPS and ticket counts; the churn
score and the company groups add risk and siblings. The fresh build is then
reconciled with the last published snapshot column by column, companies
without orders that duplicate a busy tax id are dropped, and the result is
published only when the publish gate passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.status import payment_method_class
from lojista.functions.time import as_date, month_start
from lojista.operators.accounts import rank_companies
from lojista.operators.orders import kpi_aggregates, validity
from lojista.operators.versions import current_orders
from lojista.plans.accounts import churn_risk_score, nps_value
from lojista.plans.billing import invoice_summary
from lojista.plans.companies import drop_inactive_duplicates
from lojista.plans.freight import freight_monthly_totals
from lojista.plans.identity import company_groups, company_siblings, elect_head, ticket_company_match
from lojista.plans.quality import DEFAULT_PREVIOUS_CUTOFF, publish_if_passing, view_verdicts
from lojista.session import ensure_checkpoint_dir, output_path, source_tag
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables

DEFAULT_AS_OF = "2026-04-01"
WEEKS = 8

# Order columns the customer view reads.
VIEW_ORDER_COLUMNS = ["order_id", "order_number", "account_id", "company_id", "created_at", "updated_at", "amount",
                      "order_status", "payment_status", "is_paid", "is_canceled", "payment_method", "freight_quote"]

# Company status codes and their labels; other codes have no label.
STATUS_LABELS = {1: "active", 2: "deactivated"}

# How each kind of column is reconciled with the previous snapshot.
#   backfill:        the fresh value, else the previous one
#   larger:          the larger of the two (counters never go backwards)
#   fresh_nonzero:   the fresh value unless it is missing or zero (ratios)
#   longer_map:      the previous map only when it has strictly more entries
#   fresh_nonempty:  the fresh array unless it is missing or empty
MERGE_RULE_NAMES = ("backfill", "larger", "fresh_nonzero", "longer_map", "fresh_nonempty")

COMPANY_BUILD_RULES = {
    "status": "backfill",
    "orders": "larger", "amount": "larger", "paid_orders": "larger", "paid_amount": "larger",
    "cancelled_orders": "larger", "cancelled_amount": "larger",
    "valid_orders": "larger", "pix_orders": "larger", "card_orders": "larger",
    "paid_share": "fresh_nonzero", "avg_ticket": "fresh_nonzero",
    "monthly_orders": "longer_map", "weekly_orders": "fresh_nonempty",
}


def _status_label(code: str) -> Column:
    labels = F.create_map(*[x for k, v in STATUS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(labels, F.col(code))


def order_measures(cur: DataFrame, as_of: str, weeks: int = WEEKS) -> DataFrame:
    """Per company, from current order versions: KPIs over dated orders,
    payment mix over valid ones, first and last order time, monthly valid
    order counts as a map, and valid order counts of the ``weeks`` whole
    ISO weeks before ``as_of`` as an array (oldest first, zeros included).

    Two aggregations on ``company_id``: one over the rows, one over the
    company-month counts (at most one entry per month, so the map is
    bounded by the time span, not by the company's size).
    """
    valid = validity()
    week0 = F.date_trunc("week", as_date(as_of).cast("timestamp")).cast("date")
    first_week = F.date_sub(week0, 7 * weeks)
    week_idx = F.floor(F.datediff(F.to_date("created_at"), first_week) / 7).cast("int")
    rows = (cur.filter(F.col("company_id").isNotNull() & F.col("created_at").isNotNull())
            .withColumn("_valid", valid)
            .withColumn("method", payment_method_class("payment_method"))
            .withColumn("month", month_start("created_at"))
            .withColumn("_week", F.when(F.col("_valid") & (week_idx >= 0) & (week_idx < weeks), week_idx)))
    v = F.col("_valid")
    amt = F.col("amount")
    main = rows.groupBy("company_id").agg(
        *kpi_aggregates(),
        F.count_if(v).alias("valid_orders"),
        F.count_if(v & (F.col("method") == "pix")).alias("pix_orders"),
        F.coalesce(F.sum(F.when(v & (F.col("method") == "pix"), amt)), F.lit(0)).cast("decimal(28,2)")
        .alias("pix_amount"),
        F.count_if(v & (F.col("method") == "card")).alias("card_orders"),
        F.coalesce(F.sum(F.when(v & (F.col("method") == "card"), amt)), F.lit(0)).cast("decimal(28,2)")
        .alias("card_amount"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
        *[F.count_if(F.col("_week") == i).alias(f"_w{i}") for i in range(weeks)])
    monthly = (rows.filter(v).groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("company_id").agg(F.map_from_entries(F.array_sort(F.collect_list(
                   F.struct(F.date_format("month", "yyyy-MM"), F.col("n"))))).alias("monthly_orders")))
    out = main.join(monthly, "company_id", "left")
    return out.select(
        *[c for c in main.columns if not c.startswith("_w")],
        F.try_divide(F.col("paid_orders").cast("double"), F.col("orders")).alias("paid_share"),
        F.try_divide(F.col("amount").cast("double"), F.col("orders")).alias("avg_ticket"),
        F.coalesce("monthly_orders", F.create_map().cast("map<string,bigint>")).alias("monthly_orders"),
        F.array(*[F.col(f"_w{i}") for i in range(weeks)]).alias("weekly_orders"))


def company_build(companies: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The per-company core of the customer view: identity, status label
    and order measures. Companies without orders get zero counters, an
    empty map and a zero weekly array."""
    m = order_measures(current_orders(orders), as_of)
    zero_weeks = F.array(*[F.lit(0).cast("bigint") for _ in range(WEEKS)])
    base = companies.select("company_id", "account_id", F.col("name").alias("company_name"),
                            _status_label("status_code").alias("status"))
    out = base.join(m, "company_id", "left")
    fills = {c: 0 for c in ["orders", "paid_orders", "cancelled_orders", "pending_orders", "valid_orders",
                            "pix_orders", "card_orders", "amount", "paid_amount", "cancelled_amount",
                            "pending_amount", "pix_amount", "card_amount"]}
    return (out.fillna(fills)
            .withColumn("monthly_orders", F.coalesce("monthly_orders",
                                                     F.create_map().cast("map<string,bigint>")))
            .withColumn("weekly_orders", F.coalesce("weekly_orders", zero_weeks)))


def _merge_rule(rule: str, c: str) -> Column:
    f, p = F.col(f"f.{c}"), F.col(f"p.{c}")
    if rule == "backfill":
        return F.coalesce(f, p)
    if rule == "larger":
        return F.greatest(f, p)
    if rule == "fresh_nonzero":
        return F.when(f.isNotNull() & (f != 0), f).otherwise(F.coalesce(p, f))
    if rule == "longer_map":
        return F.when(p.isNotNull() & (F.size(p) > F.coalesce(F.size(f), F.lit(-1))), p).otherwise(f)
    if rule == "fresh_nonempty":
        return F.when(f.isNotNull() & (F.size(f) > 0), f).otherwise(F.coalesce(p, f))
    raise ValueError(f"unknown merge rule {rule!r}; expected one of {MERGE_RULE_NAMES}")


def merge_with_previous(fresh: DataFrame, previous: DataFrame | None, key: str = "company_id",
                        rules: dict[str, str] | None = None) -> DataFrame:
    """Reconcile a fresh per-key build with the last published snapshot.

    The fresh build decides which keys exist (a left join); columns named in
    ``rules`` are reconciled by their rule, all others keep the fresh value.
    """
    if previous is None:
        return fresh
    rules = COMPANY_BUILD_RULES if rules is None else rules
    shared = [c for c in fresh.columns if c in previous.columns and c in rules]
    joined = fresh.alias("f").join(previous.select(key, *shared).alias("p"), key, "left")
    return joined.select(*[(_merge_rule(rules[c], c).alias(c) if c in shared else F.col(f"f.{c}").alias(c))
                           if c != key else F.col(key) for c in fresh.columns])


def restrict_before(df: DataFrame, cutoff: dt.datetime, col: str = "created_at") -> DataFrame:
    return df.filter(F.col(col) < F.lit(cutoff))


def run_merge_with_previous(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                            cutoff: dt.datetime = DEFAULT_PREVIOUS_CUTOFF) -> DataFrame:
    """Fresh company build reconciled with the build of the tables as they
    stood before ``cutoff`` (the previous snapshot)."""
    t = Tables(spark, root)
    fresh = company_build(t.companies, t.shop_orders, as_of)
    previous = company_build(restrict_before(t.companies, cutoff), restrict_before(t.shop_orders, cutoff), as_of)
    return merge_with_previous(fresh, previous)


# ------------------------------------------------------------------ full view

def account_billing(billing_customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per account: paid and pending invoice totals over its billing
    customers, and plan, fee and latest status of the customer with the
    largest paid total (ties to the smallest customer id)."""
    s = invoice_summary(items).join(billing_customers.select("customer_id", "account_id")
                                    .filter(F.col("account_id").isNotNull()), "customer_id")
    return s.groupBy("account_id").agg(
        F.sum("paid_amount").cast("decimal(28,2)").alias("invoices_paid_amount"),
        F.sum("pending_amount").cast("decimal(28,2)").alias("invoices_pending_amount"),
        F.min_by(F.struct("plan", "fee", "latest_status"),
                 F.struct((-F.col("paid_amount")).alias("_p"), F.col("customer_id"))).alias("_best")
    ).select("account_id", "invoices_paid_amount", "invoices_pending_amount",
             F.col("_best.plan").alias("plan"), F.col("_best.fee").alias("fee"),
             F.col("_best.latest_status").alias("latest_invoice_status"))


def account_surveys(responses: DataFrame) -> DataFrame:
    r = responses.dropDuplicates().filter(F.col("account_id").isNotNull() & F.col("score").isNotNull())
    return r.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("survey_responses"),
        nps_value(F.count_if(F.col("score") >= 9), F.count_if(F.col("score") <= 6), F.count(F.lit(1))).alias("nps"),
        F.max("answered_on").alias("last_survey_on"))


def customer_360(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The fresh wide row per company (before reconciliation and gate)."""
    core = company_build(t.companies, t.shop_orders, as_of)
    ranked = rank_companies(t.companies).select("company_id", "is_head")
    acc = t.accounts.select("account_id", F.col("name").alias("account_name"), "manager", "partner", "integration")
    freight = freight_monthly_totals(t.shop_orders, t.freight_costs).groupBy("account_id").agg(
        F.sum("cost").cast("decimal(28,2)").alias("freight_cost"),
        F.sum("charge").cast("decimal(28,2)").alias("freight_charge"))
    tickets = (ticket_company_match(t.tickets, t.companies).filter(F.col("company_id").isNotNull())
               .groupBy("company_id").agg(F.count(F.lit(1)).alias("tickets")))
    risk = churn_risk_score(t.companies, t.shop_orders, t.tickets, as_of).select(
        "company_id", F.col("score").alias("risk_score"), F.col("band").alias("risk_band"))
    groups = company_groups(t.companies)
    siblings = company_siblings(groups, elect_head(groups, t.companies, t.shop_orders), t.companies)
    settings = (t.payment_settings.groupBy("company_id").agg(
        F.max(F.coalesce("enabled", F.lit(False))).alias("payments_enabled"),
        F.max(F.coalesce("advance_enabled", F.lit(False))).alias("advance_enabled")))
    wide = (core.join(ranked, "company_id", "left")
            .join(acc, "account_id", "left")
            .join(settings, "company_id", "left")
            .join(account_billing(t.billing_customers, t.invoice_items), "account_id", "left")
            .join(freight, "account_id", "left")
            .join(account_surveys(t.survey_responses), "account_id", "left")
            .join(tickets, "company_id", "left")
            .join(risk, "company_id", "left")
            .join(siblings.select("company_id", "group_id", "head_company_id", "siblings"), "company_id", "left"))
    return wide.fillna({"tickets": 0, "payments_enabled": False, "advance_enabled": False})


def publish_view(fresh: DataFrame, table: VersionedTable) -> bool:
    """Publish a fresh view, reconciled with the published one, if it holds up against that one.

    The gate sees the fresh view itself: after reconciliation, counters never fall, which would hide a collapse.
    """
    previous = table.read()
    return publish_if_passing(view_verdicts(fresh, previous), lambda: table.commit(merge_with_previous(fresh, previous)))


def run_customer_360_build(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build, stage, gate and publish the customer view, without idle duplicates of busy tax ids.

    The build is staged once (a checkpoint on shared storage) so the gate
    and the publish read the same rows. The published table is a versioned
    table under the job output folder, in a folder derived from the source
    path; when the gate fails the previous version stays current. Returns
    the current published view.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    table = VersionedTable(spark, output_path(spark, "customer_360", source_tag(root)))
    # Resolve order versions once: every branch of the view reads this narrow, checkpointed frame.
    cur = current_orders(t.shop_orders.select(*VIEW_ORDER_COLUMNS)).checkpoint()
    kept = drop_inactive_duplicates(cur, t.companies).select("company_id")
    fresh = customer_360(t.with_table("shop_orders", cur), as_of).join(kept, "company_id", "left_semi").checkpoint()
    publish_view(fresh, table)
    current = table.read()
    return current if current is not None else fresh.limit(0)
