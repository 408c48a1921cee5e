"""Quality grades of texts by ordinal regression.

Graded documents train a cumulative-link model: one weight for each hashed word,
shared by all grades, and one threshold between each two neighbouring grades. The
model gives the probability of every grade or better, from which follow the
expected grade and the selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm.words import ALPHANUMERIC, SPACED, text_words

SLOTS = 1 << 18
#: Marks are runs of ASCII punctuation.
MARKS = ~ALPHANUMERIC & SPACED


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots held by a run of texts (words, marks and the share of distinct words), and where each text's begin."""
    for (_, words, bounds), (_, marks, mark_bounds) in zip(text_words(column, ALPHANUMERIC), text_words(column, MARKS)):
        rows = len(bounds) - 1
        owner = np.concatenate([np.repeat(np.arange(rows), np.diff(bounds)), np.repeat(np.arange(rows), np.diff(mark_bounds))])
        slots = np.concatenate([words >> np.uint64(47), (marks >> np.uint64(47)) ^ np.uint64(1)]).astype(np.int64)
        held = np.unique(owner * (2 * SLOTS) + slots % SLOTS)
        row = held // (2 * SLOTS)
        share = np.bincount(row, minlength=rows) / np.maximum(np.diff(bounds) + np.diff(mark_bounds), 1)
        held = np.sort(np.concatenate([held, np.arange(rows) * (2 * SLOTS) + SLOTS + (share * 20).astype(np.int64)]))
        yield held % (2 * SLOTS), np.searchsorted(held, np.arange(rows + 1) * (2 * SLOTS))


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [slots[a:b].astype(np.int32).tobytes() for slots, at in _features(batch.column("text")) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"), pa.array(held, pa.binary())],
                                         ["doc_id", "grade", "held"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(graded: DataFrame, rows: int = 12_000, least_texts: int = 20, steps: int = 200,
        decay: float = 2e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds from ``graded(doc_id, text, grade)`` with grades 0, 1, 2 and so on.

    At most ``rows`` documents, chosen by a hash of doc_id, are used; rows without
    a text or grade are skipped. Without any there are no thresholds. Words held by
    fewer than ``least_texts`` of them have no weight.
    """
    graded = graded.filter("text is not null and grade is not null").select("doc_id", "text", "grade")
    chosen = graded.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(rows)
    sample = (graded.join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(_collect, "doc_id long, grade int, held binary")
              .toArrow().to_pandas().sort_values(["doc_id", "grade"], ignore_index=True))
    if sample.empty:
        return np.zeros(2 * SLOTS, np.float32), np.zeros(0)
    held = [np.frombuffer(x, np.int32) for x in sample["held"]]
    slots, sizes, grade = np.concatenate(held), np.array([len(x) for x in held]), sample["grade"].to_numpy()
    used = np.flatnonzero(np.bincount(slots, minlength=2 * SLOTS) >= least_texts)
    column = np.full(2 * SLOTS, len(used))  # rare words share a last column that stays 0
    column[used] = np.arange(len(used))
    slots, begin = column[slots], np.cumsum(sizes) - sizes
    levels = np.arange(grade.max())
    above = grade[:, None] > levels
    # Thresholds stay in order as their distances are exponentials.
    state = np.concatenate([np.zeros(len(used)), [-2.0], np.zeros(max(len(levels) - 1, 0))])[:len(used) + len(levels)]
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, gaps = state[:len(used)], np.exp(state[len(used) + 1:])
        thresholds = np.cumsum(np.concatenate([state[len(used):len(used) + 1], gaps]))
        reach = _sigmoid(np.add.reduceat(np.append(weights, 0)[slots], begin)[:, None] - thresholds)
        # Likelihood of the observed grade: the difference of two neighbouring curves.
        padded = np.concatenate([np.ones((len(held), 1)), reach, np.zeros((len(held), 1))], axis=1)
        row = np.arange(len(held))
        chance = np.maximum(padded[row, grade] - padded[row, grade + 1], 1e-9)
        slope = padded * (1 - padded) / chance[:, None]
        curve = np.arange(padded.shape[1]) - grade[:, None]
        by_curve = np.where(curve == 0, slope, 0) - np.where(curve == 1, slope, 0)
        by_curve = by_curve[:, 1:-1] / len(held)
        by_weight = np.bincount(slots, np.repeat(by_curve.sum(axis=1), sizes), len(used) + 1)[:-1] - decay * weights
        by_threshold = -by_curve.sum(axis=0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([by_weight, by_threshold * np.concatenate([[1.0], gaps])[:len(levels)]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(2 * SLOTS, np.float32)
    weights[used] = state[:len(used)]
    return weights, np.cumsum(np.concatenate([state[len(used):len(used) + 1], np.exp(state[len(used) + 1:])]))[:len(levels)]


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, thresholds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [np.add.reduceat(weights[slots], at[:-1]) for slots, at in _features(batch.column("text"))]
        reach = _sigmoid(np.concatenate(sums)[:, None].astype(float) - thresholds)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])],
                                         ["doc_id", "expected_grade", "top_probability"])


def grade_documents(docs: DataFrame, weights: np.ndarray, thresholds: np.ndarray, least: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, top_probability, kept`` for each document.

    ``top_probability`` is the chance of the best grade and ``kept`` marks documents
    where it reaches ``least``. Null texts are graded like empty ones. A model
    without thresholds knows one grade only and keeps every document.
    """
    if not len(thresholds):
        return docs.select("doc_id", F.lit(0.0).alias("expected_grade"), F.lit(1.0).alias("top_probability"), F.lit(True).alias("kept"))
    return (docs.select("doc_id", "text").mapInArrow(partial(_score, weights=weights, thresholds=thresholds),
                                                     "doc_id long, expected_grade double, top_probability double")
            .withColumn("kept", F.col("top_probability") >= least))


def editorial_grade(quality: Column, toxic: Column) -> Column:
    """Grade of a reviewed document: 0 for toxic, 1 for poor, 2 for good ones."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def run_grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, learned from the reviewed ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", editorial_grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return grade_documents(docs, *fit(docs.select("doc_id", "text").join(labels, "doc_id")))
