"""Order KPIs per company and month, kept current from the order table read
as a stream.

Orders change after they are first written: a later version of the same
``order_id`` (a later ``updated_at``) moves it to paid or cancelled, and
versions can arrive out of order. Only the latest version of each order may
count, so the job keeps, per order, the version it currently counts in
a table split by ``order_id``:

* a version newer than the counted one emits a retraction of the old
  contribution (sign -1) and the new contribution (sign +1);
* an older or equal version arriving late emits nothing.

Each micro-batch's signed contributions are summed per company and month
and added to the KPI table, which is committed as a new table version
stamped with the micro-batch id, as is the table of orders. After a failure Spark
replays the batch with the same id, and each table skips ids it has already
committed, so nothing is counted twice.

Orders without ``created_at`` or ``company_id`` contribute nothing, exactly
like the company-month rows of the batch KPI roll-up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.status import is_cancelled_order
from lojista.functions.time import month_start
from lojista.session import output_path
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import stream_table

DELTA_SCHEMA = ("company_id string, month string, sign int, amount_cents long, "
                "paid boolean, cancelled boolean, pending boolean")
FACT_COLUMNS = ["order_id", "version", "company_id", "month", "amount_cents", "paid", "cancelled", "pending",
                "counted"]
KPI_COLUMNS = ["company_id", "month", "orders", "amount", "paid_orders", "paid_amount",
               "cancelled_orders", "cancelled_amount"]


def order_facts(orders: DataFrame) -> DataFrame:
    """Stateless per-row projection: a sortable version key and the row's
    KPI contribution.

    The version key orders rows like the batch roll-up does: latest
    ``updated_at``, then greatest payment status with NULL lowest.
    """
    version = F.concat_ws("|", F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                          F.when(F.col("payment_status").isNull(), F.lit("0"))
                          .otherwise(F.concat(F.lit("1"), F.col("payment_status"))))
    paid = F.coalesce(F.col("is_paid"), F.lit(False))
    cancelled = is_cancelled_order("order_status", "is_canceled")
    return orders.select(
        "order_id", version.alias("version"), "company_id",
        F.date_format(month_start("created_at"), "yyyy-MM-dd").alias("month"),
        (F.coalesce(F.col("amount"), F.lit(0)) * 100).cast("long").alias("amount_cents"),
        paid.alias("paid"), cancelled.alias("cancelled"),
        (F.coalesce(~F.col("is_paid"), F.lit(False)) & ~cancelled).alias("pending"),
        (F.col("created_at").isNotNull() & F.col("company_id").isNotNull()).alias("counted"))


def advance_orders(orders: VersionedTable, facts: DataFrame, batch_id: int) -> DataFrame:
    """Move orders to their newest version seen so far and return the changes in their KPI contributions.

    Each stored order names the batch that last moved it and the version that counted before, so a
    batch that was stopped after this step finds its changes again.
    """
    key = f"{batch_id:012d}"
    done = orders.last_batch()
    if done is None or done < key:
        newest = facts.groupBy("order_id").agg(F.max(F.struct(*FACT_COLUMNS[1:])).alias("now"))
        current = orders.read()
        if current is None:
            moved = newest.withColumn("before", F.lit(None).cast(newest.schema["now"].dataType))
        else:
            known = current.select(F.col("order_id").alias("_id"), F.col("now").alias("before"))
            moved = (newest.join(known, F.col("order_id").eqNullSafe(F.col("_id")), "left").drop("_id")
                     .filter(F.col("before").isNull() | (F.col("now.version") > F.col("before.version"))))
        orders.replace_rows(moved.withColumn("moved_by", F.lit(key)), ["order_id"], key)
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("of")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("of")))
    return (orders.read().filter(F.col("moved_by") == key).select(F.inline(signed)).filter("of.counted")
            .select("of.company_id", "of.month", "sign", "of.amount_cents", "of.paid", "of.cancelled", "of.pending"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    s = F.col("sign")
    cents = s * F.col("amount_cents")

    def when_sum(cond: str, value) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(cond), value)), F.lit(0)).cast("long")

    return deltas.groupBy("company_id", "month").agg(
        F.sum(s).cast("long").alias("orders"), F.sum(cents).cast("long").alias("amount_cents"),
        when_sum("paid", s).alias("paid_orders"), when_sum("paid", cents).alias("paid_cents"),
        when_sum("cancelled", s).alias("cancelled_orders"), when_sum("cancelled", cents).alias("cancelled_cents"),
        when_sum("pending", s).alias("pending_orders"), when_sum("pending", cents).alias("pending_cents"))


def apply_deltas(table: VersionedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add one micro-batch of signed contributions to the KPI table.

    Commits are stamped with the zero-padded batch id; a batch at or below
    the last committed id is a replay and is skipped. Company-months whose
    order count drops to zero disappear.
    """
    key = f"{batch_id:012d}"
    done = table.last_batch()
    if done is not None and key <= done:
        return
    change = _sum_deltas(deltas)
    current = table.read()
    if current is not None:
        both = current.unionByName(change)
        change = both.groupBy("company_id", "month").agg(
            *[F.sum(c).cast("long").alias(c) for c in both.columns if c not in ("company_id", "month")])
    table.commit(change.filter(F.col("orders") != 0), batch=key)


def _money(cents: str) -> F.Column:
    return (F.col(cents).cast("decimal(28,0)") / 100).cast("decimal(28,2)")


def read_kpis(table: VersionedTable) -> DataFrame | None:
    df = table.read()
    if df is None:
        return None
    return df.select("company_id", F.to_date("month").alias("month"), "orders", _money("amount_cents").alias("amount"),
                     "paid_orders", _money("paid_cents").alias("paid_amount"), "cancelled_orders",
                     _money("cancelled_cents").alias("cancelled_amount"))


def start_order_kpis(orders_stream: DataFrame, location: str, available_now: bool = True,
                     processing_time: str | None = None):
    """Start the stream; ``location`` holds the checkpoint, the table of orders and the
    KPI table side by side so they always belong together."""
    spark = orders_stream.sparkSession
    table, orders = VersionedTable(spark, f"{location}/kpis"), VersionedTable(spark, f"{location}/orders")
    if table.version() is not None and orders.version() is None:
        raise ValueError(f"{location} has KPIs but no table of the orders they count; start in a new location")
    writer = (order_facts(orders_stream).writeStream
              .queryName(f"order_kpis_{hashlib.sha1(location.encode()).hexdigest()[:8]}")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(lambda df, batch_id: apply_deltas(table, advance_orders(orders, df, batch_id), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def run_order_kpis_stream(spark: SparkSession, orders_stream: DataFrame, location: str) -> DataFrame:
    """Process everything available, then return the KPI table."""
    query = start_order_kpis(orders_stream, location)
    query.awaitTermination()
    result = read_kpis(VersionedTable(spark, f"{location}/kpis"))
    if result is None:
        return spark.createDataFrame([], "company_id string, month date, orders bigint, amount decimal(28,2), "
                                         "paid_orders bigint, paid_amount decimal(28,2), cancelled_orders bigint, "
                                         "cancelled_amount decimal(28,2)")
    return result


def run_streaming_order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Company-month order KPIs from ``shop_orders`` read as a stream. The
    stream's checkpoint and table live under the job output folder, in a
    folder derived from the source path; a re-run resumes from it."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    location = output_path(spark, "streams", "order_kpis_by_version", tag)
    return run_order_kpis_stream(spark, stream_table(spark, root, "shop_orders"), location)


STREAMING_ORDER_KPIS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                 ORDER BY updated_at DESC, payment_status DESC NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1),
k AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month,
             (coalesce(is_canceled, false)
              OR coalesce(upper(trim(order_status)) IN ('CANCELED', 'CANCELLED'), false)) AS canc
      FROM cur WHERE created_at IS NOT NULL AND company_id IS NOT NULL)
SELECT company_id, month, count(*)::BIGINT AS orders, sum(coalesce(amount, 0))::DECIMAL(28,2) AS amount,
       count(*) FILTER (WHERE is_paid)::BIGINT AS paid_orders,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE is_paid), 0)::DECIMAL(28,2) AS paid_amount,
       count(*) FILTER (WHERE canc)::BIGINT AS cancelled_orders,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE canc), 0)::DECIMAL(28,2) AS cancelled_amount
FROM k GROUP BY company_id, month"""
