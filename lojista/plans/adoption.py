"""Feature adoption: per account-month feature flags and the account panel.

A feature is "on" for an account in a month when the account's valid orders
of that month use it: the payment product (pix or card), freight (a
carrier), the sales assistant channel, or the catalogue channel. Each
account gets a dense month grid from its first order month to the report
month, so months without orders appear (with everything off) and a loss —
on in the previous month, off in this one — can be seen.

The grid is bounded by the time span (months per account), never by an
account's order volume; the only wide shuffles are the aggregations on
``(account_id, month)`` and on ``account_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.time import as_date
from lojista.operators.orders import valid_orders
from lojista.plans.subscriptions import plan_change_impact
from lojista.sources.tables import Tables

DEFAULT_AS_OF = "2026-04-01"

# Order sources that mark the sales assistant and the catalogue channels.
ASSISTANT_SOURCES = ("whatsapp",)
CATALOGUE_SOURCES = ("catalogo",)

# Monthly order-count milestones.
MILESTONES = (25, 80)

FEATURES = ("payments", "freight", "assistant", "catalogue")


def _feature_columns() -> dict[str, Column]:
    src = F.lower(F.trim(F.col("source")))
    return {
        "payments": F.col("method").isin("pix", "card"),
        "freight": F.nullif(F.trim(F.col("carrier")), F.lit("")).isNotNull(),
        "assistant": F.coalesce(src.isin(*ASSISTANT_SOURCES), F.lit(False)),
        "catalogue": F.coalesce(src.isin(*CATALOGUE_SOURCES), F.lit(False)),
    }


def account_months(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per account and month, from its first order month through
    the month before ``as_of``: order count, GMV, orders per feature,
    the twelve flags (has orders, each milestone, four features on, five
    losses) and the previous month's state."""
    feats = _feature_columns()
    v = valid_orders(orders).filter(F.col("created_at") < as_date(as_of))
    monthly = v.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("gmv"),
        *[F.count_if(cond).alias(f"{name}_orders") for name, cond in feats.items()])
    last_month = F.add_months(F.trunc(as_date(as_of), "MM"), -1)
    spans = monthly.groupBy("account_id").agg(F.min("month").alias("_first"))
    grid = spans.select("account_id", F.explode(F.sequence("_first", last_month, F.expr("INTERVAL 1 MONTH")))
                        .alias("month"))
    dense = grid.join(monthly, ["account_id", "month"], "left").fillna(
        {"orders": 0, "gmv": 0, **{f"{n}_orders": 0 for n in FEATURES}})
    w = Window.partitionBy("account_id").orderBy("month")
    out = dense.withColumn("has_orders", F.col("orders") > 0)
    for m in MILESTONES:
        out = out.withColumn(f"orders_{m}_plus", F.col("orders") >= m)
    for n in FEATURES:
        out = out.withColumn(n, F.col(f"{n}_orders") > 0)
    for n in ("has_orders", *FEATURES):
        lost = "lost_orders" if n == "has_orders" else f"lost_{n}"
        out = out.withColumn(lost, F.coalesce(F.lag(n).over(w), F.lit(False)) & ~F.col(n))
    return out


FLAG_COLUMNS = (["has_orders"] + [f"orders_{m}_plus" for m in MILESTONES] + list(FEATURES)
                + ["lost_orders"] + [f"lost_{n}" for n in FEATURES])


def feature_adoption(months: DataFrame) -> DataFrame:
    """Per month: account rows, GMV and how many accounts raise each flag.
    Accounts missing from the account table are included."""
    return months.groupBy("month").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS])


def adoption_panel(accounts: DataFrame, orders: DataFrame, sold: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every account with its totals, whether each feature was ever on,
    average monthly GMV over months with orders, and its month history
    (ordered array of month, orders, GMV and feature flags).

    ``sold`` holds what each account sold under each of its plans; ``plan_gmv`` lists
    its plans in order, with the GMV of 30 days under each."""
    months = account_months(orders, as_of)
    entry = F.struct("month", "orders", "gmv", *FEATURES)
    per_account = months.groupBy("account_id").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.sum("payments_orders").cast("bigint").alias("product_orders"),
        F.sum("freight_orders").cast("bigint").alias("freight_orders"),
        F.count_if("has_orders").alias("active_months"),
        *[F.bool_or(n).alias(f"ever_{n}") for n in FEATURES],
        F.count_if(F.expr(" OR ".join(FLAG_COLUMNS[-5:]))).alias("months_with_loss"),
        F.array_sort(F.collect_list(entry)).alias("history"))
    by_plan = sold.groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct("started_on", "plan", "monthly_amount"))).alias("plan_gmv"))
    out = accounts.select("account_id", "name").join(per_account, "account_id", "left").join(by_plan, "account_id", "left")
    return (out.fillna({"orders": 0, "gmv": 0, "product_orders": 0, "freight_orders": 0, "active_months": 0,
                        "months_with_loss": 0, **{f"ever_{n}": False for n in FEATURES}})
            .withColumn("avg_monthly_gmv", F.try_divide(F.col("gmv"), F.col("active_months")).cast("decimal(28,2)"))
            .withColumn("history", F.coalesce("history", F.array().cast(per_account.schema["history"].dataType)))
            .withColumn("plan_gmv", F.coalesce("plan_gmv", F.array().cast(by_plan.schema["plan_gmv"].dataType)))
            .select("account_id", "name", "orders", "gmv", "product_orders", "freight_orders", "active_months",
                    "avg_monthly_gmv", *[f"ever_{n}" for n in FEATURES], "months_with_loss", "history", "plan_gmv"))


def run_adoption_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    sold = plan_change_impact(t.invoice_items, t.billing_customers, t.shop_orders, as_of)
    return adoption_panel(t.accounts, t.shop_orders, sold, as_of)


def run_feature_adoption(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return feature_adoption(account_months(Tables(spark, root).shop_orders, as_of))
