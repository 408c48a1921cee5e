"""Tables kept up to date from documents landed as text, one row per delivery.

A body may be cut off, blank or an error; only bodies that are whole JSON count.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.text import blank_to_null, squish
from lojista.session import ensure_checkpoint_dir, output_path, source_tag
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables

log = logging.getLogger(__name__)

TICKET_COLUMNS = ["ticket_id", "pipeline", "subject", "stage_code", "created_at", "modified_at"]
# Dataset of the platform itself, landed beside those of the tenants.
PLATFORM_DATASET = "usage metrics model"


def _text(value: str, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def ticket_versions(documents: DataFrame) -> DataFrame:
    """Ticket versions on landed CRM search pages; pages without a list of results give none."""
    found = (documents.filter(F.col("source") == "crm_tickets").select(F.try_parse_json("body").alias("page"))
             .select(F.explode(F.try_variant_get("page", "$.results", "array<variant>")).alias("r")))

    def field(name: str) -> Column:
        text = _text("r", f"$.properties.{name}")
        return F.when(squish(text) != "", text)

    return found.select(
        _text("r", "$.id").alias("ticket_id"), field("pipeline").alias("pipeline"), field("subject").alias("subject"),
        field("stage").alias("stage_code"), squish(field("created")).try_cast("timestamp_ntz").alias("created_at"),
        squish(field("modified")).try_cast("timestamp_ntz").alias("modified_at")).filter(squish("ticket_id") != "")


def merge_tickets(tickets: DataFrame, versions: DataFrame) -> DataFrame:
    """The newest version of every ticket, stored or landed, and where it came from.

    The greatest struct is the newest version: modification time first, a landed version before a stored
    one, then the other columns. It is reduced within each task first, so a ticket with many versions ships few rows.
    """
    both = (tickets.select(*TICKET_COLUMNS, F.lit("table").alias("source"))
            .unionByName(versions.select(*TICKET_COLUMNS, F.lit("page").alias("source"))))
    rank = F.struct("modified_at", (F.col("source") == "page").alias("landed"), "stage_code", "subject", "created_at", "pipeline",
                    "source")
    newest = both.groupBy("ticket_id").agg(F.max(rank).alias("v"))
    return newest.select("ticket_id", *[F.col(f"v.{c}").alias(c) for c in (*TICKET_COLUMNS[1:], "source")])


def run_crm_ticket_sync(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed pages into the ticket table, commit it as a new version and return it."""
    t = Tables(spark, root)
    table = VersionedTable(spark, output_path(spark, "tickets", source_tag(root)))
    table.commit(merge_tickets(t.tickets, ticket_versions(t.landed_documents)))
    return table.read()


def published_status_changes(documents: DataFrame) -> DataFrame:
    """Each company's first known status and every later change, from the documents that earlier runs published.

    Companies that a release leaves out or lists without a status keep the status they had.
    """
    wrapped = F.regexp_extract("body", r"(?s)^\s*const\s+DATA\s*=(.*);\s*$", 1)
    listed = (documents.filter(F.col("source") == "published")
              .select("document_id", "landed_at", F.try_parse_json(F.when(wrapped != "", wrapped).otherwise(F.col("body"))).alias("d"))
              .select("document_id", "landed_at", F.posexplode(F.try_variant_get("d", "$.companies", "array<variant>")).alias("pos", "c"))
              .select("document_id", "landed_at", "pos", _text("c", "$.id").alias("company_id"),
                      F.lower(blank_to_null(_text("c", "$.status"))).alias("status"))
              .filter((squish("company_id") != "") & F.col("status").isNotNull()))
    known = listed.groupBy("company_id", F.col("landed_at").alias("changed_at")).agg(
        F.max_by("status", F.struct("document_id", "pos")).alias("status"))
    w = Window.partitionBy("company_id").orderBy("changed_at")
    changes = (known.withColumn("previous_status", F.lag("status").over(w))
               .filter(F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status"))))
    until = F.lead("changed_at").over(w) - F.col("changed_at")
    return changes.select("company_id", "changed_at", "status", "previous_status",
                          F.extract(F.lit("DAY"), until).cast("int").alias("days"))


def run_published_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return published_status_changes(Tables(spark, root).landed_documents)


def _cell(row: Column, name: str) -> Column:
    """Value of a result row under the key that names ``name`` in brackets, as text."""
    return F.get(F.filter(F.map_entries(row), lambda e: F.endswith(e["key"], F.lit(f"[{name}]"))), F.lit(0))["value"]


def tenant_usage(documents: DataFrame) -> DataFrame:
    """One row per tenant: usage totals from its newest good answers, or the state ``failed`` without them."""
    tenant = squish(F.regexp_replace(squish(F.lower("subject")), r"- assistente$", ""))
    answers = (documents.filter(F.col("source").isin("dataset_orders", "dataset_interactions"))
               .withColumn("tenant", tenant).filter(F.col("tenant") != PLATFORM_DATASET)
               .withColumn("answer", F.try_parse_json("body")))
    good = (F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\{") & F.col("answer").isNotNull() & _text("answer", "$.error").isNull()
    rows = F.coalesce(F.try_variant_get("answer", "$.results[0].tables[0].rows", "array<map<string,string>>"),
                      F.array().cast("array<map<string,string>>"))
    answers = answers.select("tenant", "source", rows.alias("rows"), F.when(good, F.struct("landed_at", "document_id")).alias("version"))

    def newest(source: str) -> Column:
        return F.max_by("rows", F.when(F.col("source") == source, F.col("version")))

    tenants = answers.groupBy("tenant").agg(newest("dataset_orders").alias("o"), newest("dataset_interactions").alias("i"))

    def day(row: Column, name: str) -> Column:
        return _cell(row, name).try_cast("date")

    def total(rows: str, dated_by: str, name: str, kind: str) -> Column:
        number = "decimal(38,4)"
        return F.aggregate(F.filter(rows, lambda r: day(r, dated_by).isNotNull()), F.lit(0).cast(number),
                           lambda acc, r: (acc + F.coalesce(_cell(r, name).try_cast(number), F.lit(0))).cast(number)).cast(kind)

    totals = tenants.select(
        "tenant", (F.col("o").isNull() | F.col("i").isNull()).alias("failed"),
        total("o", "created_at", "orders", "bigint").alias("orders"), total("o", "created_at", "sales", "decimal(28,2)").alias("sales"),
        total("i", "day", "interactions", "bigint").alias("interactions"), total("i", "day", "automated", "bigint").alias("automated"),
        F.greatest(F.array_max(F.transform("o", lambda r: day(r, "created_at"))),
                   F.array_max(F.transform("i", lambda r: day(r, "day")))).alias("last_day"))
    share = F.round(F.try_divide((100 * F.col("automated")).cast("decimal(18,0)"), F.col("interactions").cast("decimal(18,0)")), 1)
    totals = totals.withColumn("automated_pct", F.coalesce(share.cast("double"), F.lit(0.0)))
    state = (F.when(F.col("failed"), "failed").when((F.col("orders") == 0) & (F.col("interactions") == 0), "empty").otherwise("loaded"))
    return totals.select("tenant", state.alias("state"), *[
        F.when(~F.col("failed"), F.col(c)).alias(c) for c in ("orders", "sales", "interactions", "automated", "automated_pct", "last_day")])


def run_tenant_dataset_load(spark: SparkSession, root: str) -> DataFrame:
    """Usage totals per tenant; the number of tenants that failed goes to the log."""
    ensure_checkpoint_dir(spark)
    usage = tenant_usage(Tables(spark, root).landed_documents).checkpoint()
    log.warning("%d tenants failed to load", usage.filter(F.col("state") == "failed").count())
    return usage
