"""Declared schemas of the raw tables; readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _struct(("account_id", L), ("name", S), ("modules", S), ("partner", S),
                   ("manager", S), ("integration", S), ("created_at", TS))

COMPANIES = _struct(("company_id", S), ("account_id", L), ("tax_id", S), ("name", S),
                    ("legal_name", S), ("status_code", I), ("has_integration", B),
                    ("plan_value", MONEY), ("created_at", TS))

SHOP_ORDERS = _struct(("order_id", S), ("order_number", L), ("account_id", L),
                      ("company_id", S), ("created_at", TS), ("updated_at", TS),
                      ("amount", MONEY), ("order_status", S), ("payment_status", S),
                      ("is_paid", B), ("is_canceled", B), ("is_closed", B),
                      ("payment_method", S), ("provider", S), ("paid_at", TS),
                      ("transaction_value", MONEY), ("buyer_id", S), ("buyer_name", S),
                      ("source", S), ("carrier", S), ("freight_quote", MONEY),
                      ("label_url", S))

LEGACY_ORDERS = _struct(("source_rank", I), ("order_id", S), ("company_id", S),
                        ("account_id", L), ("buyer_id", S), ("amount", MONEY),
                        ("created_at", TS), ("payment_status", S), ("status_code", I),
                        ("app", S))

RECEIVABLES = _struct(("receivable_id", S), ("order_id", S), ("company_id", S),
                      ("account_id", L), ("provider", S), ("number", I),
                      ("buyer_paid_at", TS), ("due_at", TS), ("paid_at", TS),
                      ("status", S), ("net", MONEY), ("gross", MONEY), ("fee", MONEY),
                      ("antifraud_fee", MONEY), ("advance_fee", MONEY),
                      ("transaction_id", S))

PAYMENT_SETTINGS = _struct(("company_id", S), ("account_id", L), ("enabled", B),
                           ("card_enabled", B), ("pix_enabled", B),
                           ("advance_enabled", B), ("advance_rate", T.DoubleType()),
                           ("workspace_id", S))

INSTALLMENT = _struct(("id", S), ("amount_cents", L), ("fee_cents", L), ("due", TS),
                      ("status", S))

PURCHASES = _struct(("purchase_id", S), ("workspace_id", S), ("transaction_id", S),
                    ("order_id", S), ("status", S), ("amount_cents", L), ("fee_cents", L),
                    ("tags", T.ArrayType(S)), ("metadata_json", S), ("created_at", TS),
                    ("updated_at", TS), ("generated_at", TS),
                    ("installments", T.ArrayType(INSTALLMENT)))

BILLING_CUSTOMERS = _struct(("customer_id", S), ("account_id", L), ("name", S))

INVOICE_ITEMS = _struct(("invoice_id", S), ("item_id", S), ("customer_id", S),
                        ("brand", S), ("plan", S), ("status", S), ("description", S),
                        ("price_cents", L), ("quantity", I), ("total_cents", L),
                        ("created_at", TS), ("due_date", T.DateType()))

SURVEY_RESPONSES = _struct(("account_id", L), ("company_name", S), ("score", I),
                           ("answered_on", T.DateType()), ("phone", S), ("manager", S),
                           ("comment", S))

TICKETS = _struct(("ticket_id", S), ("pipeline", S), ("subject", S), ("stage_code", S),
                  ("created_at", TS), ("modified_at", TS))

FREIGHT_COSTS = _struct(("parcel_key", S), ("cost_text", S), ("operator", S),
                        ("service", S))

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "companies": COMPANIES,
    "shop_orders": SHOP_ORDERS,
    "legacy_orders": LEGACY_ORDERS,
    "receivables": RECEIVABLES,
    "payment_settings": PAYMENT_SETTINGS,
    "purchases": PURCHASES,
    "billing_customers": BILLING_CUSTOMERS,
    "invoice_items": INVOICE_ITEMS,
    "survey_responses": SURVEY_RESPONSES,
    "tickets": TICKETS,
    "freight_costs": FREIGHT_COSTS,
}
