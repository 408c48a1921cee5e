"""Usage reports: the sales assistant and the catalogue links.

Both reports aggregate per tenant (or company) at several grains at once
with grouping sets, so the raw rows are read and shuffled once and the
month, week and lifetime rows come out of the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojista.functions.time import month_start
from lojista.operators.orders import valid_orders

# Order sources written by the sales assistant.
ASSISTANT_SOURCES = ("whatsapp",)
CATALOGUE_SOURCE = "catalogo"


def _week_start(c: str | Column) -> Column:
    """Monday of the ISO week, as a DATE."""
    return F.date_trunc("week", F.col(c) if isinstance(c, str) else c).cast("date")


def _grain_sets(key: str, measures: list[Column], df: DataFrame) -> DataFrame:
    """Aggregate ``df`` (with ``month`` and ``week`` columns) per key by
    month, by week and over the whole lifetime in one pass."""
    out = df.groupingSets([[key, "month"], [key, "week"], [key]], key, "month", "week").agg(
        F.grouping_id().alias("_g"), *measures)
    grain = (F.when(F.col("_g") == 1, "month").when(F.col("_g") == 2, "week").otherwise("lifetime"))
    period = F.when(F.col("_g") == 1, F.col("month")).when(F.col("_g") == 2, F.col("week"))
    return out.select(key, grain.alias("grain"), period.alias("period"),
                      *[c for c in out.columns if c not in (key, "month", "week", "_g")])


def assistant_usage(orders: DataFrame, interactions: DataFrame,
                    sources: tuple[str, ...] = ASSISTANT_SOURCES) -> DataFrame:
    """Per tenant (account) by month, ISO week and lifetime: assistant
    orders and sales (paid amount), interactions, automated and human
    counts, and the automated share in percent to 1 decimal (0 without
    interactions).

    ``interactions`` holds one row per tenant and day: ``account_id``,
    ``day``, ``total`` and ``automated``; the human count of a day is total
    minus automated, floored at 0. Tenants idle at a grain produce no row.
    """
    src = F.lower(F.trim(F.col("source")))
    o = (valid_orders(orders).filter(F.coalesce(src.isin(*sources), F.lit(False)))
         .withColumn("week", _week_start("created_at")))
    paid = F.coalesce(F.col("is_paid"), F.lit(False))
    order_side = _grain_sets("account_id", [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("sales")], o)
    i = (interactions.filter(F.col("account_id").isNotNull() & F.col("day").isNotNull())
         .withColumn("month", month_start("day")).withColumn("week", _week_start("day"))
         .withColumn("_human", F.greatest(F.col("total") - F.col("automated"), F.lit(0))))
    inter_side = _grain_sets("account_id", [
        F.sum("total").cast("bigint").alias("interactions"),
        F.sum("automated").cast("bigint").alias("automated"),
        F.sum("_human").cast("bigint").alias("human")], i)
    keys = ["account_id", "grain", "period"]
    o_, i_ = order_side.alias("o"), inter_side.alias("i")
    cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys]
    both = (o_.join(i_, cond, "full_outer")
            .select(*[F.coalesce(F.col(f"o.{k}"), F.col(f"i.{k}")).alias(k) for k in keys],
                    "o.orders", "o.sales", "i.interactions", "i.automated", "i.human")
            .fillna({"orders": 0, "sales": 0, "interactions": 0, "automated": 0, "human": 0}))
    share = F.coalesce(F.round(F.try_divide(F.col("automated") * 100.0, F.col("interactions")), 1), F.lit(0.0))
    return (both.filter((F.col("orders") > 0) | (F.col("interactions") > 0))
            .select(*keys, "orders", "sales", "interactions", "automated", "human",
                    share.cast("double").alias("automated_share")))


def engagement_metrics(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Catalogue links (a row count) and clicks (a sum of the ``clicks``
    counter) per company, by month and in total. ``links`` has
    ``company_id`` and ``created_at``; ``clicks`` has ``company_id``, ``at``
    and ``clicks``. Undated rows count in the total but in no month."""
    rows = (links.select("company_id", month_start("created_at").alias("month"),
                         F.lit(1).alias("_link"), F.lit(None).cast("bigint").alias("_clicks"))
            .unionByName(clicks.select("company_id", month_start("at").alias("month"),
                                       F.lit(None).cast("int").alias("_link"),
                                       F.col("clicks").cast("bigint").alias("_clicks")))
            .filter(F.col("company_id").isNotNull()))
    out = rows.groupingSets([["company_id", "month"], ["company_id"]], "company_id", "month").agg(
        F.grouping_id().alias("_g"),
        F.coalesce(F.sum("_link"), F.lit(0)).cast("bigint").alias("links"),
        F.coalesce(F.sum("_clicks"), F.lit(0)).cast("bigint").alias("clicks"))
    grain = F.when(F.col("_g") == 1, "total").otherwise("month")
    return (out.filter((F.col("_g") == 1) | F.col("month").isNotNull())
            .select("company_id", grain.alias("grain"), "month", "links", "clicks"))


def catalogue_funnel(links: DataFrame, clicks: DataFrame, orders: DataFrame, heads: DataFrame) -> DataFrame:
    """Links sent, clicks on them and valid catalogue orders of each head office and month, and how many lead to the next.

    ``heads`` names the head office of each company; a company it lacks stands for itself. Rates are null where nothing came before.
    """
    engaged = engagement_metrics(links, clicks).filter("grain = 'month'").select("company_id", "month", "links", "clicks")
    sold = (valid_orders(orders).filter((F.lower(F.trim("source")) == CATALOGUE_SOURCE) & F.col("company_id").isNotNull())
            .groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    steps = engaged.unionByName(sold, allowMissingColumns=True).join(heads, "company_id", "left")
    totals = steps.groupBy(F.coalesce("head_company_id", "company_id").alias("head_company_id"), "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("links", "clicks", "orders")], F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    return totals.withColumns({"clicks_per_link": F.try_divide("clicks", "links"), "orders_per_click": F.try_divide("orders", "clicks")})


# Sale types of the weekly pivot; any other label counts as "other".
SALE_TYPES = ("direct", "influenced")


def weekly_sale_type_pivot(orders: DataFrame, label: str = "sale_type", event: str | None = None,
                           sale_types: tuple[str, ...] = SALE_TYPES, other: str = "other") -> DataFrame:
    """Weekly valid-order count and amount per account by sale type, and
    optionally weekly counts of an open-ended event column as a map.

    The pivot values are given, so Spark needs no extra pass to find them;
    labels outside them fold into ``other``. The event map is built from a
    per-(account, week, event) count, bounded by the number of event kinds.
    """
    v = valid_orders(orders).withColumn("week", _week_start("created_at"))
    lab = F.lower(F.trim(F.col(label)))
    v = v.withColumn("_type", F.when(lab.isin(*sale_types), lab).otherwise(F.lit(other)))
    kinds = [*sale_types, other]
    pivot = (v.groupBy("account_id", "week").pivot("_type", kinds)
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    pivot = pivot.fillna(0)
    if event is None:
        return pivot
    events = (v.filter(F.col(event).isNotNull()).groupBy("account_id", "week", event)
              .agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("account_id", "week")
              .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(event, "_n")))).alias("events")))
    return pivot.join(events, ["account_id", "week"], "left").withColumn(
        "events", F.coalesce("events", F.create_map().cast("map<string,bigint>")))


def overlay_series(base: DataFrame, patch: DataFrame, keys: list[str], columns: list[str],
                   month: str = "month", zero_missing: bool = False) -> DataFrame:
    """Replace chosen measures of a per-key monthly series with a patch.

    Months the patch has replace the base values of ``columns`` (other
    columns keep the base); months only the patch has are added with zeros
    elsewhere. With ``zero_missing``, keys present in the patch get zero
    for ``columns`` in base months the patch lacks.
    """
    on = [*keys, month]
    others = [c for c in base.columns if c not in on and c not in columns]
    p = patch.select(*on, *[F.col(c).alias(f"_p_{c}") for c in columns], F.lit(True).alias("_in_patch"))
    patched_keys = patch.select(*keys).distinct().withColumn("_key_patched", F.lit(True))
    out = base.join(p, on, "full_outer").join(patched_keys, keys, "left")

    def measure(c: str) -> Column:
        if zero_missing:
            fallback = F.when(F.coalesce("_key_patched", F.lit(False)), F.lit(0)).otherwise(F.col(c))
        else:
            fallback = F.col(c)
        return F.when(F.col("_in_patch"), F.col(f"_p_{c}")).otherwise(F.coalesce(fallback, F.lit(0))).alias(c)

    return out.select(*on, *[measure(c) for c in columns],
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) if dict(base.dtypes)[c] != "string" else F.col(c)
                        for c in others])
