"""Nightly load of the raw tables into a catalog schema that reports read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojista.operators.versions import current_orders, latest_ticket_versions
from lojista.plans.purchases import newest_snapshots
from lojista.plans.receivables import collapse_receivables
from lojista.session import source_tag
from lojista.sinks.files import publish_table
from lojista.sources.tables import Tables

# How each table loses its old versions, and the key it is stored by. Other tables lose their repeated rows.
VERSIONED = {"shop_orders": (current_orders, "order_id"), "purchases": (newest_snapshots, "purchase_id"),
             "tickets": (latest_ticket_versions, "ticket_id"), "receivables": (collapse_receivables, "receivable_id")}
LOADED = ("accounts", "companies", "shop_orders", "legacy_orders", "receivables", "purchases", "invoice_items", "tickets")


def load_table(raw: DataFrame, name: str, schema: str) -> tuple[str, int, int]:
    """Store one table in ``schema`` and return its name, the rows read and the rows stored."""
    pick, key = VERSIONED.get(name, (DataFrame.distinct, None))
    stored = publish_table(pick(raw), f"{schema}.{name}", [key] if key else None)
    return name, raw.count(), raw.sparkSession.table(stored).count()


def run_warehouse_refresh(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Load every table; reports then read them with the root ``catalog:<schema>``.

    Each table is replaced once its new rows are complete, so a load that fails leaves it and those after it as they were.
    Without ``schema`` the name is derived from the source.
    """
    schema = schema or f"warehouse_{source_tag(root)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    t = Tables(spark, root)
    return spark.createDataFrame([load_table(t[name], name, schema) for name in LOADED], "table_name string, rows_read bigint, rows_stored bigint")


WAREHOUSE_REFRESH_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_read, "
    + (f"count(DISTINCT {VERSIONED[name][1]})::BIGINT" if name in VERSIONED else f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))::BIGINT")
    + f" AS rows_stored FROM {name}" for name in LOADED)
