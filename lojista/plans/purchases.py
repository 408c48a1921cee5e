"""Payment-provider purchases: newest snapshot per purchase, its instalments
flattened and numbered, and the lookups still to request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.status import is_card_method
from lojista.functions.text import blank_to_null
from lojista.operators.versions import current_orders, latest_per_key
from lojista.plans.sql_common import CURRENT_ORDERS_CTE
from lojista.sources.tables import Tables


def snapshot_order(columns: list[str] | None = None) -> list[Column]:
    """Newest snapshot first: greatest generation time, then update time,
    then status. Snapshots equal in all three can still differ (a second
    delivery missing fields), so the most complete one wins: metadata
    present, fewer undated instalments, a fee, then the tags text. The pick
    never depends on arrival or task order. With ``columns``, tie-breakers
    on fields the frame lacks are left out."""
    have = set(columns) if columns is not None else None

    def has(c: str) -> bool:
        return have is None or c in have

    order = [F.col("generated_at").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
             F.col("status").desc_nulls_last()]
    if has("metadata_json"):
        order.append(F.col("metadata_json").isNotNull().desc())
    if has("installments"):
        order.append(F.when(F.col("installments").isNull(), F.lit(0)).otherwise(
            F.size(F.filter("installments", lambda x: x["due"].isNull()))).asc())
    if has("fee_cents"):
        order.append(F.col("fee_cents").isNotNull().desc())
    if has("tags"):
        order.append(F.to_json("tags").desc_nulls_last())
    return order


def newest_snapshots(purchases: DataFrame) -> DataFrame:
    """The newest snapshot of each purchase under :func:`snapshot_order`."""
    return latest_per_key(purchases, ["purchase_id"], snapshot_order(purchases.columns))


def flatten_installments(snapshots: DataFrame) -> DataFrame:
    """One row per instalment of each snapshot, numbered from 1 by due date
    (undated first, then array position). Sorting happens inside each row's
    array, so no shuffle is needed."""
    keyed = F.transform(F.col("installments"),
                        lambda x, i: F.struct(x["due"].isNotNull().alias("_dated"), x["due"].alias("_due"),
                                              i.alias("_pos"), x.alias("_it")))
    return (snapshots.select("purchase_id", "workspace_id", F.posexplode(F.array_sort(keyed)).alias("_n", "_e"))
            .select("purchase_id", "workspace_id", (F.col("_n") + 1).cast("int").alias("number"),
                    F.col("_e._it.id").alias("installment_id"), F.col("_e._it.amount_cents").alias("amount_cents"),
                    F.col("_e._it.fee_cents").alias("fee_cents"), F.col("_e._it.due").alias("due"),
                    F.col("_e._it.status").alias("status")))


def purchase_installments_flatten(purchases: DataFrame) -> DataFrame:
    return flatten_installments(newest_snapshots(purchases))


def run_purchase_installments_flatten(spark: SparkSession, root: str) -> DataFrame:
    return purchase_installments_flatten(Tables(spark, root).purchases)


# The snapshot order in SQL: newest, then the most complete payload.
SNAPSHOT_ORDER_SQL = """generated_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST,
  (metadata_json IS NOT NULL) DESC, coalesce(len(list_filter(installments, lambda x: x.due IS NULL)), 0) ASC,
  (fee_cents IS NOT NULL) DESC, to_json(tags)::VARCHAR DESC NULLS LAST"""

NEWEST_SNAPSHOTS_CTE = """ns AS (SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY """ + SNAPSHOT_ORDER_SQL + """) AS rn_
  FROM purchases) WHERE rn_ = 1)"""

PURCHASE_INSTALLMENTS_FLATTEN_SQL = "WITH " + NEWEST_SNAPSHOTS_CTE + """,
e AS (SELECT purchase_id, workspace_id, unnest(installments) AS it, generate_subscripts(installments, 1) AS pos FROM ns)
SELECT purchase_id, workspace_id,
       row_number() OVER (PARTITION BY purchase_id ORDER BY it.due ASC NULLS FIRST, pos)::INTEGER AS number,
       it.id AS installment_id, it.amount_cents, it.fee_cents, it.due, it.status
FROM e"""


def purchase_lookup_keys(orders: DataFrame, settings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct (order, workspace) pairs of paid card orders that no purchase
    payload covers yet; the workspace comes from the company's settings."""
    paid_card = (current_orders(orders)
                 .filter(F.coalesce(F.col("is_paid"), F.lit(False)) & is_card_method("payment_method"))
                 .select(blank_to_null("order_id").alias("order_id"), "company_id"))
    spaces = settings.select("company_id", blank_to_null("workspace_id").alias("workspace_id")).filter(
        F.col("workspace_id").isNotNull()).distinct()
    seen = purchases.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return (paid_card.filter(F.col("order_id").isNotNull()).join(spaces, "company_id")
            .join(seen, "order_id", "left_anti").select("order_id", "workspace_id").distinct())


def run_purchase_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_lookup_keys(t.shop_orders, t.payment_settings, t.purchases)


PURCHASE_LOOKUP_KEYS_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
pc AS (SELECT nullif(trim(order_id), '') AS order_id, company_id FROM cur
       WHERE is_paid AND regexp_matches(lower(coalesce(payment_method, '')), 'credit|card|cartao')),
ws AS (SELECT DISTINCT company_id, nullif(trim(workspace_id), '') AS workspace_id FROM payment_settings)
SELECT DISTINCT pc.order_id, ws.workspace_id FROM pc JOIN ws USING (company_id)
WHERE pc.order_id IS NOT NULL AND ws.workspace_id IS NOT NULL
  AND pc.order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)"""


def purchase_lookup_requests(orders: DataFrame, receivables: DataFrame, settings: DataFrame) -> DataFrame:
    """The purchase lookups to send: one row per (workspace, transaction,
    order) for each paid card order, its receivables' transaction ids and
    its company's payment workspaces, with the order context a report needs
    (number, company, date, buyer, whether the company advances payments).
    Orders without a workspace or a transaction id need no lookup."""
    paid_card = (current_orders(orders)
                 .filter(F.coalesce(F.col("is_paid"), F.lit(False)) & is_card_method("payment_method"))
                 .select(blank_to_null("order_id").alias("order_id"), "order_number", "company_id",
                         F.col("created_at").alias("order_created_at"), "buyer_name")
                 .filter(F.col("order_id").isNotNull()))
    txs = (receivables.select(blank_to_null("order_id").alias("order_id"),
                              blank_to_null("transaction_id").alias("transaction_id"))
           .filter(F.col("order_id").isNotNull() & F.col("transaction_id").isNotNull()).distinct())
    spaces = (settings.select("company_id", blank_to_null("workspace_id").alias("workspace_id"), "advance_enabled")
              .filter(F.col("workspace_id").isNotNull())
              .groupBy("company_id", "workspace_id")
              .agg(F.coalesce(F.bool_or("advance_enabled"), F.lit(False)).alias("advance_enabled")))
    return (paid_card.join(txs, "order_id").join(spaces, "company_id")
            .select("workspace_id", "transaction_id", "order_id", "order_number", "company_id",
                    "order_created_at", "buyer_name", "advance_enabled"))


def run_purchase_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_lookup_requests(t.shop_orders, t.receivables, t.payment_settings)
