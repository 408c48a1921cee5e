"""Language of a text by a string kernel.

Two texts are compared by the byte n-grams of one to three bytes that both hold
(presence, not counts), divided by the geometric mean of what each holds. A
bounded sample of labelled documents supplies landmark texts; the Nyström method
turns similarities to them into features, and one kernel ridge regression per
language is fitted on these. Since the kernel is an inner product, landmarks and
regressions fold into one weight per n-gram and language, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.llm.words import text_buffers

#: Hashed n-grams; single bytes and pairs of frequent letters keep slots of their own in practice.
SLOTS = 1 << 14
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # all but letters


def presence(column: pa.Array, rows: int = 64) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, matrix)`` with a row for each text and a 1 for each n-gram it holds."""
    raw, offsets = text_buffers(column)
    for first in range(0, len(column), rows):
        last = min(first + rows, len(column))
        held = np.zeros((last - first, SLOTS), np.float32)
        for row in range(first, last):
            for begin in range(offsets[row], offsets[row + 1], 1 << 18):
                part = _FOLD[raw[begin:min(begin + (1 << 18) + 2, offsets[row + 1])]]
                grams = part.copy()
                for size in range(3):
                    held[row - first, (grams * np.uint32(2654435761)) >> np.uint32(18)] = 1
                    grams = grams[:-1] * np.uint32(257) + part[size + 1:] + np.uint32(7919) if len(grams) > 1 else grams[:0]
        yield first, held


def _unit(held: np.ndarray) -> np.ndarray:
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [x.tobytes() for _, held in presence(batch.column("text")) for x in np.packbits(held > 0, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "held"])


def fit(labelled: DataFrame, per_language: int = 400, landmarks: int = 320, ridge: float = 1e-3) -> tuple[list[str], np.ndarray]:
    """Languages and the weight of each n-gram for each, from ``labelled(doc_id, text, lang)``.

    At most ``per_language`` documents of each language are used, chosen by a hash
    of doc_id; rows without a text or language are skipped.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.filter("text is not null and lang is not null").select("doc_id", "lang")
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language).select("doc_id"))
    sample = (labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
              .select("text", "lang").mapInArrow(_pack, "lang string, held binary").toArrow().to_pandas()
              .sort_values(["held", "lang"], ignore_index=True))
    languages = sorted(sample["lang"].unique())
    if not languages:
        return [], np.zeros((SLOTS, 0), np.float32)
    packed = np.frombuffer(b"".join(sample["held"]), np.uint8).reshape(len(sample), SLOTS // 8)
    marks = np.random.default_rng(5).permutation(len(sample))[:landmarks]
    base = _unit(np.unpackbits(packed[marks], axis=1).astype(np.float32))
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = np.concatenate([_unit(np.unpackbits(packed[i:i + 256], axis=1).astype(np.float32)) @ base.T
                               for i in range(0, len(packed), 256)]) @ root
    targets = (sample["lang"].to_numpy()[:, None] == np.array(languages)).astype(float)
    # Languages count alike, however many documents each has.
    weight = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) / len(languages)
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(len(marks)), features.T @ (targets * weight))
    return languages, (base.T @ (root @ solved)).astype(np.float32)


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = np.array(languages, object)
    for batch in batches:
        scores = np.concatenate([_unit(held) @ weights for _, held in presence(batch.column("text"))])
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc_id", "readable"]).columns, pa.array(names[scores.argmax(axis=1)], pa.string()), pa.array(scores.max(axis=1).clip(0, 1).astype(float))],
            ["doc_id", "readable", "lang_pred", "score"])


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: a third, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def predict(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for each document; ``score`` (0 to 1) is the winning regression's value.

    Texts that are null or hold no letter get ``und`` and 0, and so do all when no
    language was learned.
    """
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    found = docs.select("doc_id", "text", readable).mapInArrow(partial(_predict, languages=languages, weights=weights),
                                                               "doc_id long, readable boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))


def run_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (predict(docs, *fit(docs.filter(~held_out(F.col("doc_id")))))
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score"))
