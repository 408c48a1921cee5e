"""Order status, payment method and flag classification."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojista.functions.text import col, fold, squish, strip_accents, upper_clean

# Substrings of the folded payment method that mean a card payment.
CARD_WORDS = ("credit", "card", "cartao")
PIX_WORD = "pix"


def payment_method_class(c: str | Column) -> Column:
    """``card`` if the lower-cased, accent-free method contains credit, card or
    cartao; else ``pix`` if it contains pix; else ``other`` (NULL included)."""
    m = fold(c)
    is_card = F.coalesce(m.rlike("|".join(CARD_WORDS)), F.lit(False))
    is_pix = F.coalesce(F.contains(m, F.lit(PIX_WORD)), F.lit(False))
    return F.when(is_card, "card").when(is_pix, "pix").otherwise("other")


def is_card_method(c: str | Column) -> Column:
    return F.coalesce(F.lower(col(c)).rlike("|".join(CARD_WORDS)), F.lit(False))


def is_cancelled_order(order_status: str | Column, is_canceled: str | Column) -> Column:
    """Cancel flag set, or order status CANCELED / CANCELLED (trimmed, any case)."""
    st = upper_clean(order_status)
    return F.coalesce(col(is_canceled), F.lit(False)) | F.coalesce(st.isin("CANCELED", "CANCELLED"), F.lit(False))


def current_status_class(order_status: str | Column = "order_status",
                         payment_status: str | Column = "payment_status",
                         is_canceled: str | Column = "is_canceled") -> Column:
    """Status of a current-system order; the first rule that holds wins."""
    pay = F.coalesce(upper_clean(payment_status), F.lit(""))
    order = F.coalesce(upper_clean(order_status), F.lit(""))
    cancelled = F.coalesce(col(is_canceled), F.lit(False)) | order.isin("CANCELED", "CANCELLED")
    return (F.when(pay == "PAID", "paid")
            .when(cancelled, "cancelled")
            .when(pay.isin("PENDING", "WAITING") | (order == "PENDING"), "pending")
            .when(pay.isin("REJECTED", "REFUSED"), "cancelled")
            .when(pay.isin("APPROVED", "AUTHORIZED"), "paid")
            .otherwise("other"))


def legacy_status_class(payment_status: str | Column = "payment_status",
                        status_code: str | Column = "status_code") -> Column:
    """Status of a legacy-system order from Portuguese text, then its code."""
    sp = F.coalesce(F.upper(squish(strip_accents(payment_status))), F.lit(""))
    code = col(status_code)
    return (F.when(sp.isin("PAGO", "AUTORIZADO"), "paid")
            .when(F.contains(sp, F.lit("CANCEL")) | (sp == "REJEITADO"), "cancelled")
            .when(F.contains(sp, F.lit("ANALISE")), "pending")
            .when(code == 3, "cancelled")
            .when(code == 1, "paid")
            .otherwise("other"))


# Text values read as true in exported flag columns.
TRUE_WORDS = ("true", "1", "sim", "yes", "s")


def flag(c: str | Column, keep_null: bool = False) -> Column:
    """Flag text or boolean to BOOLEAN; anything unlisted is false."""
    t = F.lower(squish(col(c).cast("string")))
    value = F.coalesce(t.isin(*TRUE_WORDS), F.lit(False))
    return F.when(col(c).isNull(), F.lit(None).cast("boolean")).otherwise(value) if keep_null else value


def decode(c: str | Column, mapping: Mapping[str, str], keep_unknown: bool = True) -> Column:
    """Code to label through a literal map; unknown codes keep their code."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    label = F.try_element_at(F.create_map(*items), col(c).cast("string"))
    return F.coalesce(label, col(c).cast("string")) if keep_unknown else label
