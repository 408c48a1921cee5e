"""Preparation of a training corpus, from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of the documents they get.

Documents without a doc_id, and different texts that share one, are documents of
their own and keep the doc_id they came with. Rows equal in doc_id and text are copies.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm import byte_pairs, decontamination, languages, near_dedup, span_dedup
from lojista.llm.storage import stage


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters; correct the language of the others."""
    found = languages.predict(docs, *languages.fit(docs)).select(
        F.col("doc_id").alias("_doc"), F.col("lang_pred").alias("_lang")).filter(F.col("_lang") != languages.UNKNOWN)
    kept = docs.join(found.dropDuplicates(["_doc"]), docs["doc_id"] == F.col("_doc"))
    return kept.withColumn("lang", F.col("_lang")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    kept = near_dedup.near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def first_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    cut = span_dedup.remove_repeated_spans(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hit = decontamination.contamination(docs, benchmark).filter("contaminated").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.encode_and_decode(docs, ranks)


def in_short_batches(step: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage with few rows in each Arrow batch, as whole texts need far more memory than usual rows."""
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return step(spark, docs, tables_dir)
    return run_step


def with_own_ids(step: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage over ids that tell all different documents apart; the result has the given ids again.

    Only missing ids, and those of all but one of the texts that share an id, are replaced. The new ones come last in order.
    """
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        text = F.xxhash64("text")
        shared = (docs.filter("doc_id is not null").groupBy(F.col("doc_id").alias("_shared")).agg(F.min(text).alias("_first"), F.max(text).alias("_last"))
                  .filter("_first < _last").drop("_last"))
        # Mostly empty. Once its size is known, the texts are joined to it without a shuffle.
        shared = stage(shared, "shared-ids")
        new = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.lit(1 << 62))
        keyed = (docs.join(shared, docs["doc_id"] == F.col("_shared"), "left").withColumn("_given_id", F.col("doc_id"))
                 .withColumn("doc_id", F.when(F.col("doc_id").isNull() | (text != F.col("_first")), new).otherwise(F.col("doc_id")))
                 .drop("_shared", "_first"))
        return step(spark, keyed, tables_dir).withColumn("doc_id", F.col("_given_id")).select(docs.columns)
    return run_step


STAGES = [
    ("language identification", in_short_batches(with_own_ids(known_language))),
    ("near-duplicate removal", in_short_batches(with_own_ids(one_of_each))),
    ("repeated passage removal", in_short_batches(with_own_ids(first_passages))),
    ("benchmark decontamination", in_short_batches(with_own_ids(no_benchmarks))),
    ("byte-pair encoding", in_short_batches(token_ids)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
