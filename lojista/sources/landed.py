"""Readers for response files landed by fetch jobs.

Fetching is not this library's job; these readers take folders of JSON
Lines files that hold raw responses and turn them into typed rows with one
distributed scan each:

* query-result envelopes: ``{"results": [{"tables": [{"rows": [...]}]}]}``
  where each row is an object keyed ``Table[Column]``; an envelope with an
  ``error`` gives no rows. Only the first table of the first result counts;
* CRM pages: ``{"results": [{"id", "properties": {...}}], "paging": ...}``;
* purchase lookups: one provider answer per (workspace, transaction)
  request, kept when it succeeded and holds a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = ("results array<struct<tables: array<struct<rows: array<map<string,string>>>>>>, "
                   "error struct<code: string, message: string>")

CRM_SCHEMA = ("results array<struct<id: string, properties: map<string,string>>>, "
              "paging struct<next: struct<after: string>>")

# CRM property names of the ticket fields.
TICKET_PROPERTIES = {"subject": "subject", "pipeline": "hs_pipeline", "stage_code": "hs_pipeline_stage",
                     "created_at": "createdate", "modified_at": "hs_lastmodifieddate"}

# Epoch as a time-zone-free timestamp: submission times are UTC epoch milliseconds.



def read_result_envelopes(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Typed rows of the first table of the first result of every envelope.

    Keys ``Table[Column]`` become ``Column``; values are cast to the schema
    with ``try_cast`` semantics (a bad value becomes NULL, not a failure).
    """
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    env = spark.read.schema(ENVELOPE_SCHEMA).json(path)
    rows = (env.filter(F.col("error").isNull())
            .select(F.explode(F.get(F.get("results", F.lit(0))["tables"], F.lit(0))["rows"]).alias("row"))
            .select(F.transform_keys("row", lambda k, _: F.regexp_replace(k, r"^.*\[(.*)\]$", "$1")).alias("row")))
    return rows.select(*[F.col("row")[f.name].try_cast(f.dataType).alias(f.name) for f in struct.fields])


def read_crm_tickets(spark: SparkSession, path: str, pipeline: str | None = None) -> DataFrame:
    """Tickets from paged CRM results: id, pipeline, subject, stage,
    created and modified times (UTC); optionally one pipeline only."""
    pages = spark.read.schema(CRM_SCHEMA).json(path)
    items = pages.select(F.explode("results").alias("r"))
    p = F.col("r.properties")
    out = items.select(
        F.col("r.id").alias("ticket_id"), p[TICKET_PROPERTIES["pipeline"]].alias("pipeline"),
        p[TICKET_PROPERTIES["subject"]].alias("subject"), p[TICKET_PROPERTIES["stage_code"]].alias("stage_code"),
        p[TICKET_PROPERTIES["created_at"]].try_cast("timestamp_ntz").alias("created_at"),
        p[TICKET_PROPERTIES["modified_at"]].try_cast("timestamp_ntz").alias("modified_at"))
    return out if pipeline is None else out.filter(F.col("pipeline") == pipeline)


# One landed purchase lookup: the request keys and the provider's raw answer.
PURCHASE_RESPONSE_SCHEMA = (
    "workspace_id string, transaction_id string, response struct<success: boolean, message: struct<purchase: struct<"
    "id: string, status: string, amount: bigint, fee: bigint, currencyCode: string, installmentCount: int, "
    "fundingType: string, network: string, cardEnding: string, holderName: string, source: string, "
    "tags: array<string>, transactionIds: array<string>, created: string, updated: string, "
    "installments: array<struct<id: string, amount: bigint, fee: bigint, due: string, nominalDue: string, "
    "status: string, fundingType: string, isProtected: boolean, transactionIds: array<string>>>>>>")


def read_purchase_responses(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """Purchases from landed lookup responses, with the order context of the
    request that asked for them.

    Each JSON line holds ``workspace_id``, ``transaction_id`` and the raw
    ``response``. Failed responses and responses without a purchase give
    no rows. Missing money and counts become 0, missing lists empty and
    missing text blank; times become UTC timestamps. A lookup landed more
    than once keeps its most recently updated answer. Only responses to
    ``requests`` (a frame keyed by ``workspace_id`` and ``transaction_id``)
    are kept, each joined to its request row.
    """
    raw = spark.read.schema(PURCHASE_RESPONSE_SCHEMA).json(path)
    p = F.col("response.message.purchase")
    ok = raw.filter(F.coalesce(F.col("response.success"), F.lit(False)) & p.isNotNull() & p["id"].isNotNull())

    def text(c):
        return F.coalesce(c, F.lit(""))

    def cents(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    def ids(c):
        return F.coalesce(c, F.array().cast("array<string>"))

    inst = F.transform(F.coalesce(p["installments"], F.array()), lambda i: F.struct(
        text(i["id"]).alias("id"), cents(i["amount"]).alias("amount_cents"), cents(i["fee"]).alias("fee_cents"),
        i["due"].try_cast("timestamp_ntz").alias("due"),
        i["nominalDue"].try_cast("timestamp_ntz").alias("nominal_due"), text(i["status"]).alias("status"),
        text(i["fundingType"]).alias("funding_type"),
        F.coalesce(i["isProtected"], F.lit(False)).alias("is_protected"),
        ids(i["transactionIds"]).alias("transaction_ids")))
    purchases = ok.select(
        "workspace_id", "transaction_id",
        p["id"].alias("purchase_id"), text(p["status"]).alias("status"),
        cents(p["amount"]).alias("amount_cents"), cents(p["fee"]).alias("fee_cents"),
        text(p["currencyCode"]).alias("currency_code"),
        F.coalesce(p["installmentCount"], F.lit(0)).alias("installment_count"),
        text(p["fundingType"]).alias("funding_type"), text(p["network"]).alias("network"),
        text(p["cardEnding"]).alias("card_ending"), text(p["holderName"]).alias("holder_name"),
        text(p["source"]).alias("source"), ids(p["tags"]).alias("tags"),
        ids(p["transactionIds"]).alias("transaction_ids"),
        p["created"].try_cast("timestamp_ntz").alias("created_at"),
        F.coalesce(p["updated"], p["created"]).try_cast("timestamp_ntz").alias("updated_at"),
        inst.alias("installments"))
    w = Window.partitionBy("workspace_id", "transaction_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("purchase_id"))
    latest = purchases.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    return requests.join(latest, ["workspace_id", "transaction_id"])
