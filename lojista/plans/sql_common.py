"""Shared pieces of the reference SQL (DuckDB dialect) used by the tests.

Each report's reference SQL is built from these common table expressions:
``cur`` is the current version of each order and ``valid`` the valid ones
with their payment method class and UTC month.
"""

CURRENT_ORDERS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY updated_at DESC NULLS LAST, payment_status DESC NULLS LAST) AS rn_
    FROM shop_orders) WHERE rn_ = 1)"""

METHOD_SQL = """CASE WHEN regexp_matches(lower(strip_accents(coalesce(payment_method, ''))), 'credit|card|cartao') THEN 'card'
     WHEN contains(lower(strip_accents(coalesce(payment_method, ''))), 'pix') THEN 'pix' ELSE 'other' END"""

VALID_ORDERS_CTE = CURRENT_ORDERS_CTE + """,
valid AS (
  SELECT *, """ + METHOD_SQL + """ AS method,
         CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM cur
  WHERE account_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0 AND amount < 50000)"""

ACTIVE_ACCOUNT_SQL = """(list_contains(list_transform(string_split(lower(coalesce(modules, '')), ','), lambda x: trim(x)), 'vendas')
   AND NOT coalesce(contains(lower(name), 'teste'), false))"""

NOT_TRIAL_PARTNER_SQL = "(partner IS NULL OR lower(trim(partner)) NOT IN ('trial', 'treinamento'))"


def mix_sql(amount: str = "amount", paid: bool = False) -> str:
    parts = [f"count(*) FILTER (WHERE method = 'pix')::BIGINT AS pix_orders",
             f"coalesce(sum({amount}) FILTER (WHERE method = 'pix'), 0)::DECIMAL(28,2) AS pix_amount",
             f"count(*) FILTER (WHERE method = 'card')::BIGINT AS card_orders",
             f"coalesce(sum({amount}) FILTER (WHERE method = 'card'), 0)::DECIMAL(28,2) AS card_amount"]
    if paid:
        parts += [f"count(*) FILTER (WHERE is_paid)::BIGINT AS paid_orders",
                  f"coalesce(sum({amount}) FILTER (WHERE is_paid), 0)::DECIMAL(28,2) AS paid_amount"]
    parts += ["count(*)::BIGINT AS orders", f"coalesce(sum({amount}), 0)::DECIMAL(28,2) AS amount"]
    return ",\n       ".join(parts)
