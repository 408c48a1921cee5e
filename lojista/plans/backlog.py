"""Past states of card purchases, rebuilt from the history of their snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.text import squish
from lojista.operators.versions import latest_per_key
from lojista.plans.purchases import snapshot_order
from lojista.session import output_path, source_tag
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables


def record_states(table: VersionedTable, purchases: DataFrame) -> int:
    """Add purchase snapshots to a history in which each row is valid from ``valid_from`` to before ``valid_to``.

    Snapshots may arrive late, twice or in any split; the history ends up the same, and
    :func:`lojista.sinks.versioned.snapshot_at` rebuilds the purchases of any moment from it. Only rows that a batch changes
    are written. Of snapshots taken at one moment the last updated counts, then the greatest status and amount.
    """
    columns, known = purchases.columns, table.read()
    snapshots = purchases
    if known is not None:
        snapshots = known.select(columns).join(purchases.select("purchase_id").distinct(), "purchase_id", "left_semi").unionByName(purchases)
    order = [F.desc_nulls_last(c) for c in ("updated_at", "status", "amount_cents")] + snapshot_order(columns)[3:]
    until = F.lead("generated_at").over(Window.partitionBy("purchase_id").orderBy("generated_at"))
    rows = latest_per_key(snapshots, ["purchase_id", "generated_at"], order).withColumn("valid_from", F.col("generated_at")).withColumn("valid_to", until)
    if known is not None:
        same = F.struct(*rows.columns)
        rows = rows.join(known.select(F.struct(*rows.columns).alias("_known")), same.eqNullSafe(F.col("_known")), "left_anti")
    return table.replace_rows(rows, ["purchase_id", "valid_from"])


def purchase_backlog_daily(history: DataFrame) -> DataFrame:
    """Purchases and money in each status at the end of every UTC day, and how many purchases came to it that day.

    Each purchase adds to its status on the day it comes and takes away on the day it leaves. These changes are added
    up by day and status first, so running totals cover days, not purchases.
    """
    lasting = history.select("purchase_id", F.lower(squish("status")).alias("status"), (F.col("amount_cents").cast("decimal(26,0)") / 100).alias("amount"),
                             F.to_date("valid_from").alias("day"), F.to_date("valid_to").alias("until")).filter("until is null or until > day")
    before = F.lag("status").over(Window.partitionBy("purchase_id").orderBy("day"))
    lasting = lasting.withColumn("entered", F.when(before == F.col("status"), 0).otherwise(1))
    left = lasting.filter("until is not null").select("status", F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount"), F.lit(0).alias("entered"))
    changes = (lasting.select("status", "day", F.lit(1).alias("n"), "amount", "entered").unionByName(left)
               .groupBy("status", "day").agg(*[F.sum(c).alias(c) for c in ("n", "amount", "entered")]))
    last_day = history.agg(F.to_date(F.max("valid_from"))).scalar()
    days = changes.groupBy("status").agg(F.min("day").alias("first")).select("status", F.explode(F.sequence("first", last_day)).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, ["status", "day"], "left").select(
        "day", "status", F.sum("n").over(so_far).alias("purchases"), F.sum("amount").over(so_far).cast("decimal(28,2)").alias("amount"),
        F.coalesce("entered", F.lit(0)).cast("bigint").alias("entered")).filter("purchases > 0")


def run_purchase_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bring the purchase history up to date, then report every day from it."""
    table = VersionedTable(spark, output_path(spark, "purchase_states", source_tag(root)))
    record_states(table, Tables(spark, root).purchases)
    return purchase_backlog_daily(table.read())


PURCHASE_BACKLOG_DAILY_SQL = """
WITH days AS (SELECT unnest(generate_series(min(generated_at)::DATE, max(generated_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM purchases),
s AS (SELECT *, generated_at::DATE AS d FROM purchases),
last_of_day AS (SELECT purchase_id, d, lower(trim(status)) AS status, amount_cents FROM s QUALIFY row_number() OVER (PARTITION BY purchase_id, d
      ORDER BY generated_at DESC, updated_at DESC, s.status DESC, amount_cents DESC) = 1),
ends AS (SELECT *, lead(d) OVER (PARTITION BY purchase_id ORDER BY d) AS until, lag(status) OVER (PARTITION BY purchase_id ORDER BY d) AS before FROM last_of_day)
SELECT day, status, count(*)::BIGINT AS purchases, (sum(amount_cents) / 100)::DECIMAL(28,2) AS amount,
       count(*) FILTER (WHERE d = day AND before IS DISTINCT FROM status)::BIGINT AS entered
FROM days JOIN ends ON d <= day AND (until IS NULL OR day < until)
GROUP BY day, status"""
