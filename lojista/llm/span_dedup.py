"""Removal of passages that repeat within or across documents.

Every run of some consecutive sentences is hashed and joined over the whole corpus.
So is every run of a longer number of words, wherever it begins. There are as many of these as words,
so neighbouring runs that share a key are first compared as one stretch, and only
those that share their key with another are taken apart.

The first place of a run, by doc_id and then position, stays; all other words
covered by a later place of it are cut out of their documents. Case (A-Z) and
white space don't matter when runs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lojista.llm.storage import discard, stage
from lojista.llm.words import SPACED, hash_words, row_chunks, span_hashes, stretches, text_buffers, text_words, word_edges

_SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


def _sentences(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First word of every sentence of some rows.

    A sentence ends after a word that closes with ``.``, ``!`` or ``?``, at a line
    break and at the end of its row.
    """
    part, edges = raw[offsets[0]:offsets[-1]], offsets - offsets[0]
    starts, ends = word_edges(part, edges, SPACED)
    if not len(starts):
        return starts
    lines = np.concatenate([[0], np.cumsum(part == 10)])
    first = np.ones(len(starts), bool)
    first[1:] = _SENTENCE_ENDS[part[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
    first[np.searchsorted(starts, edges[:-1][edges[:-1] <= starts[-1]])] = True
    return np.flatnonzero(first)


def _sentence_runs(batches: Iterator[pa.RecordBatch], sentences: int, words: int) -> Iterator[pa.RecordBatch]:
    """``doc_id, run, first, last``: each run's hash and the words from ``first`` to before ``last``."""
    for batch in batches:
        raw, offsets = text_buffers(batch.column("text"))
        ids = batch.column("doc_id")
        for low, high in row_chunks(offsets):
            rows = offsets[low:high + 1]
            hashes, bounds = hash_words(raw, rows, SPACED)
            heads = _sentences(raw, rows)
            if not len(heads):
                continue
            row = np.searchsorted(bounds, heads, side="right") - 1
            opening = np.searchsorted(heads, bounds)
            begin, stop = opening[row], opening[row + 1]
            index = np.arange(len(heads))
            ends = np.append(heads, len(hashes))
            last = np.maximum(index + sentences, np.searchsorted(ends, heads + words))
            whole = (index == begin) & (last > stop)
            last[whole] = stop[whole]
            keep = last <= stop
            row, starts, stops = row[keep], heads[keep], ends[last[keep]]
            spans = span_hashes(hashes, starts, stops)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(low + row)), pa.array(spans.view(np.int64)),
                pa.array((starts - bounds[row]).astype(np.int32)), pa.array((stops - bounds[row]).astype(np.int32)),
            ], ["doc_id", "run", "first", "last"])


def _long_runs(batches: Iterator[pa.RecordBatch], long: int) -> Iterator[pa.RecordBatch]:
    """``doc_id, key, stretch, first, starts, own`` of the stretches of runs of ``long`` words."""
    for batch in batches:
        ids = batch.column("doc_id")
        for low, hashes, bounds in text_words(batch.column("text"), SPACED):
            begin, stop, row, keys, own = stretches(hashes, bounds, long, -(-long // 2))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(low + row)), pa.array(keys.view(np.int64)), pa.array(span_hashes(hashes, begin, stop + long - 1).view(np.int64)),
                 pa.array((begin - bounds[row]).astype(np.int32)), pa.array((stop - begin).astype(np.int32)), pa.array(own)],
                ["doc_id", "key", "stretch", "first", "starts", "own"])


def _take_apart(batches: Iterator[pa.RecordBatch], long: int) -> Iterator[pa.RecordBatch]:
    """``stretch, copies, doc_id, first, offset, run`` of each run in the wanted stretches of some texts."""
    for batch in batches:
        wanted, ids = batch.column("wanted"), batch.column("doc_id")
        edges = np.concatenate([[0], np.cumsum(wanted.value_lengths().to_numpy())])
        columns = wanted.flatten().flatten()
        for low, hashes, bounds in text_words(batch.column("text"), SPACED):
            rows = slice(edges[low], edges[low + len(bounds) - 1])
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(edges[low:low + len(bounds)]))
            stretch, first, starts, copies = (column.to_numpy()[rows] for column in columns)
            # Another text of the same doc_id may lack the stretch.
            here = bounds[owner] + first + starts - 1 + long <= bounds[owner + 1]
            begin = (bounds[owner] + first)[here]
            here[here] = span_hashes(hashes, begin, begin + starts[here] - 1 + long).view(np.int64) == stretch[here]
            owner, stretch, first, starts, copies = (x[here] for x in (owner, stretch, first, starts, copies))
            part = np.repeat(np.arange(len(starts)), starts)
            offset = np.arange(len(part)) - np.repeat(np.cumsum(starts) - starts, starts)
            place = bounds[owner[part]] + first[part] + offset
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretch[part]), pa.array(copies[part]), ids.take(pa.array(low + owner[part])), pa.array(first[part]),
                 pa.array(offset.astype(np.int32)), pa.array(span_hashes(hashes, place, place + long).view(np.int64))],
                ["stretch", "copies", "doc_id", "first", "offset", "run"])


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts without the words in ``cuts``, a list of (first, last) each."""
    out, bounds = texts.to_pylist(), cuts.offsets.to_numpy()
    firsts, lasts = (cuts.values.field(name).to_numpy(zero_copy_only=False) for name in ("first", "last"))
    for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        if low < high and out[row]:
            raw = np.frombuffer(out[row].encode(), np.uint8)
            begins, _ = word_edges(raw, np.array([0, len(raw)]), SPACED)
            edges, size = np.concatenate([[0], begins, [len(raw)]]), len(begins) + 1
            depth = (np.bincount(np.minimum(firsts[low:high], size - 1), minlength=size)
                     - np.bincount(np.minimum(lasts[low:high], size - 1), minlength=size))
            gone = np.concatenate([[False], np.cumsum(depth)[:-1] > 0])
            out[row] = raw[~np.repeat(gone, np.diff(edges))].tobytes().decode()
    return pa.array(out, texts.type)


def _sentence_cuts(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    """``doc_id, first, last`` of the words to cut for runs of sentences."""
    runs = docs.mapInArrow(partial(_sentence_runs, sentences=sentences, words=words), "doc_id long, run long, first int, last int")
    # Most runs occur once; only the others are kept with their places.
    repeated = stage(runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("origin")).filter("n > 1").drop("n"), "repeated")
    origin = F.col("origin.doc_id") == F.col("doc_id")
    kept_to = F.when(origin, F.col("origin.first") + F.col("last") - F.col("first")).otherwise(0)
    return (runs.join(repeated, "run").filter(~origin | (F.col("origin.first") != F.col("first")))
            .select("doc_id", F.greatest("first", kept_to).alias("first"), "last"))


def _long_cuts(docs: DataFrame, long: int) -> DataFrame:
    """``doc_id, first, last`` of the words to cut for runs of ``long`` words."""
    every = stage(docs.mapInArrow(partial(_long_runs, long=long), "doc_id long, key long, stretch long, first int, starts int, own boolean"), "stretches")
    keys = every.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("own").alias("own")).filter("n > 1 or own").select("key")
    shared = stage(every.join(keys, "key", "left_semi").select("doc_id", "stretch", "first", "starts"), "shared")
    discard(every)
    wanted = (shared.groupBy("stretch").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "starts")).alias("at"))
              .groupBy(F.col("at.doc_id").alias("_doc")).agg(F.collect_list(F.struct("stretch", "at.first", "at.starts", "copies")).alias("wanted")))
    # Each different stretch is taken apart once, where it comes first.
    runs = stage(docs.join(wanted, docs["doc_id"] == F.col("_doc")).select("doc_id", "text", "wanted").mapInArrow(
        partial(_take_apart, long=long), "stretch long, copies long, doc_id long, first int, offset int, run long"), "runs")
    place = F.struct("doc_id", (F.col("first") + F.col("offset")).alias("first"))
    origins = runs.groupBy("run").agg(F.sum("copies").alias("n"), F.min(place).alias("origin")).filter("n > 1")
    # Neighbouring runs mostly come from the same passage and are cut as one.
    passages = stage(runs.join(origins, "run").groupBy(
        "stretch", F.col("origin.doc_id").alias("source"), (F.col("origin.first") - F.col("offset")).alias("source_first")).agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")), "passages")
    discard(runs)
    own = F.col("source") == F.col("doc_id")
    begin = F.greatest("first", F.when(own, F.col("source_first") + long).otherwise(0))
    return (shared.join(passages, "stretch").filter(~own | (F.col("source_first") != F.col("first")))
            .select("doc_id", (begin + F.col("low")).alias("first"), (F.col("first") + F.col("high") + long).alias("last")))


def remove_repeated_spans(docs: DataFrame, sentences: int = 3, words: int = 12, long: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns stay as they are.

    A run is ``sentences`` sentences, extended until it holds ``words`` words, so
    that runs of very short sentences don't match by chance. Any ``long`` words in a
    row are a run too, even if they begin or end inside a sentence. A document too short
    for one run counts as a run as a whole. A later copy of a whole document is
    left with an empty text; null and empty texts stay as they are. Where places of a run overlap, its first one
    stays whole. Rows without a doc_id are not compared. Rows that share a doc_id are treated as one document.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    cuts = (_sentence_cuts(texts, sentences, words).union(_long_cuts(texts, long))
            .groupBy(F.col("doc_id").alias("_cut_doc")).agg(F.collect_set(F.struct("first", "last")).alias("_cuts")))
    return (docs.join(cuts, docs["doc_id"] == cuts["_cut_doc"], "left")
            .withColumn("text", _cut("text", "_cuts")).drop("_cut_doc", "_cuts"))


def run_remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each passage left only where it occurs first."""
    return remove_repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
