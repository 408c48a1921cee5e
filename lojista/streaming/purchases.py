"""Ingest purchase payloads as a stream: history of every snapshot, and the
current state of each purchase.

Purchase snapshots land as files; a purchase appears in several snapshots
with an evolving status, some snapshots arrive after newer ones and some are
delivered twice. Each micro-batch:

1. appends its distinct snapshots to the history table, partitioned by the
   snapshot's generation day and the batch id. A snapshot identical to one
   already stored (same content key) is not stored again. The batch's own
   partitions are written with dynamic partition overwrite, so a replayed
   batch replaces what a failed attempt left instead of adding to it;
2. upserts the current table with the newest snapshot of each purchase in
   the batch (greatest ``generated_at``, then ``updated_at``, then
   ``status``, then the most complete payload), but only where it sorts
   before the stored row: a late, older payload changes history only. The current table is committed as a
   new version stamped with the batch id; replays are skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.plans.purchases import SNAPSHOT_ORDER_SQL, snapshot_order
from lojista.session import output_path
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import stream_table

CURRENT_COLUMNS = ["purchase_id", "workspace_id", "transaction_id", "order_id", "status", "amount_cents",
                   "fee_cents", "tags", "metadata_json", "generated_at", "installment_count"]


def content_key(columns: list[str]) -> Column:
    """SHA-256 of the row's JSON text: equal rows, and only they, share it
    (a 64-bit hash would collide at billions of rows)."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def append_history(batch: DataFrame, history_path: str, batch_id: int) -> None:
    spark = batch.sparkSession
    cols = [c for c in batch.columns]
    rows = (batch.withColumn("row_key", content_key(cols)).dropDuplicates(["row_key"])
            .withColumn("gen_date", F.to_date("generated_at")).withColumn("batch_id", F.lit(batch_id)))
    try:
        earlier = (spark.read.parquet(history_path).filter(F.col("batch_id") < batch_id)
                   .select("gen_date", "row_key"))
        rows = rows.join(earlier, ["gen_date", "row_key"], "left_anti")
    except AnalysisException:
        pass
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("gen_date", "batch_id").parquet(history_path))


def upsert_current(batch: DataFrame, table: VersionedTable, batch_id: int) -> None:
    key = f"{batch_id:012d}"
    done = table.last_batch()
    if done is not None and key <= done:
        return
    w = Window.partitionBy("purchase_id").orderBy(*snapshot_order(batch.columns))
    newest = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    current = table.read()
    if current is None:
        table.replace_rows(newest, ["purchase_id"], key)
        return
    # The stored row of each touched purchase competes with the batch's
    # newest under the same order; on a full tie the stored row stays, so a
    # late or repeated payload never replaces what is current.
    touched = current.join(newest.select("purchase_id"), "purchase_id", "left_semi")
    contest = touched.withColumn("_stored", F.lit(1)).unionByName(newest.withColumn("_stored", F.lit(0)))
    pick = Window.partitionBy("purchase_id").orderBy(*snapshot_order(batch.columns), F.col("_stored").desc())
    winners = contest.withColumn("_rn", F.row_number().over(pick)).filter("_rn = 1").drop("_rn", "_stored")
    table.replace_rows(winners, ["purchase_id"], key)


def ingest_batch(batch: DataFrame, batch_id: int, location: str) -> None:
    batch = batch.persist()
    try:
        append_history(batch, f"{location}/history", batch_id)
        upsert_current(batch, VersionedTable(batch.sparkSession, f"{location}/current"), batch_id)
    finally:
        batch.unpersist()


def current_view(current: DataFrame) -> DataFrame:
    """The reported columns: tags as JSON array text, instalment count."""
    count = F.when(F.col("installments").isNull(), F.lit(0)).otherwise(F.size("installments")).cast("int")
    return current.select("purchase_id", "workspace_id", "transaction_id", "order_id", "status", "amount_cents",
                          "fee_cents", F.to_json("tags").alias("tags"), "metadata_json", "generated_at",
                          count.alias("installment_count"))


def start_purchase_ingest(purchases_stream: DataFrame, location: str, available_now: bool = True,
                          processing_time: str | None = None):
    writer = (purchases_stream.writeStream
              .queryName(f"purchase_ingest_{hashlib.sha1(location.encode()).hexdigest()[:8]}")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, location)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 hour")
    return writer.start()


def read_history(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/history")


def run_purchase_ingest_stream(spark: SparkSession, purchases_stream: DataFrame, location: str) -> DataFrame:
    """Process everything available, then return the current table."""
    start_purchase_ingest(purchases_stream, location).awaitTermination()
    current = VersionedTable(spark, f"{location}/current").read()
    if current is None:
        current = spark.createDataFrame([], purchases_stream.schema)
    return current_view(current)


def run_purchase_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current purchases after streaming ``purchases`` into history and
    current tables under the job output folder (a folder derived from the
    source path; a re-run resumes from its checkpoint)."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    location = output_path(spark, "streams", "purchases", tag)
    return run_purchase_ingest_stream(spark, stream_table(spark, root, "purchases"), location)


PURCHASE_SNAPSHOT_INGEST_SQL = """
SELECT purchase_id, workspace_id, transaction_id, order_id, status, amount_cents, fee_cents,
       to_json(tags)::VARCHAR AS tags, metadata_json, generated_at,
       coalesce(len(installments), 0)::INTEGER AS installment_count
FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id
                                   ORDER BY """ + SNAPSHOT_ORDER_SQL + """) AS rn
      FROM purchases) WHERE rn = 1"""
