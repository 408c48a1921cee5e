"""Benchmark texts found in training documents through a positional inverted index.

The index is kept in segments, each covering some documents: for every term the
ascending positions where it occurs. A search takes the windows of consecutive
words of the benchmark items. In each segment it starts from the window's rarest
term, shifts that term's positions by the term's offset in the window, and
intersects them with the shifted positions of the next rarest terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm.storage import short_batches, stage
from lojista.llm.words import ALPHANUMERIC, text_words

#: Characters of benchmark text that one search holds in every task; larger benchmarks are searched in blocks.
BLOCK_CHARS = 16_000_000

_SEGMENT = "doc_ids array<long>, lengths array<int>, terms array<long>, ends array<int>, positions array<int>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, bounds in text_words(batch.column("text"), ALPHANUMERIC):
            positions = np.argsort(words, kind="stable").astype(np.int32)
            ordered = words[positions]
            ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) + 1 if len(words) else np.zeros(0, int)
            columns = [batch.column("doc_id").slice(first, len(bounds) - 1), pa.array(np.diff(bounds).astype(np.int32)),
                       pa.array(ordered[ends - 1].view(np.int64)), pa.array(ends.astype(np.int32)), pa.array(positions)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns],
                ["doc_ids", "lengths", "terms", "ends", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all words of ``docs(doc_id, text)``; one row per segment.

    Words are lower-cased (A-Z) runs of digits, letters and characters beyond
    ASCII. A null text has none.
    """
    return stage(docs.select("doc_id", "text").mapInArrow(_segments, _SEGMENT)
                 .withColumn("segment", F.monotonically_increasing_id()), "index")


def _windows(items: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the item, length and word hashes (padded with 0) of each window."""
    owners, lengths, terms = [], [], []
    for batch in items.to_batches():
        for first, words, bounds in text_words(batch.column("text"), ALPHANUMERIC):
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                length = min(size, b - a)
                if length:
                    found = np.lib.stride_tricks.sliding_window_view(words[a:b], length)
                    terms.append(np.pad(found, ((0, 0), (0, size - length))))
                    owners += [first + row] * len(found)
                    lengths += [length] * len(found)
    return np.array(owners, int), np.array(lengths, int), np.concatenate(terms) if terms else np.zeros((0, size), np.uint64)


def _search(batches: Iterator[pa.RecordBatch], ids: pa.Array, owners: np.ndarray, lengths: np.ndarray,
            terms: np.ndarray, slop: int) -> Iterator[pa.RecordBatch]:
    vocabulary, numbers = np.unique(terms, return_inverse=True)
    numbers = numbers.reshape(terms.shape)
    used = np.arange(terms.shape[1]) < lengths[:, None]
    for batch in batches:
        for row in range(batch.num_rows):
            size, known, ends, positions = (batch.column(x)[row].values.to_numpy() for x in ("lengths", "terms", "ends", "positions"))
            if not len(known):
                continue
            place = np.minimum(np.searchsorted(known.view(np.uint64), vocabulary), len(known) - 1)
            counts = np.where(known.view(np.uint64)[place] == vocabulary, np.diff(ends, prepend=0)[place], 0)
            frequency = np.where(used, counts[numbers], np.iinfo(np.int64).max)
            live = np.flatnonzero(frequency.min(axis=1) > 0)
            if not len(live):
                continue
            rarest = np.argsort(frequency[live], axis=1, kind="stable")
            # Positions as one sorted list of (term, position) keys.
            keys = np.repeat(np.arange(len(known)), np.diff(ends, prepend=0)) << 32 | positions
            head = numbers[live, rarest[:, 0]]
            count = counts[head]
            window = np.repeat(live, count)
            order = np.repeat(rarest, count, axis=0)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = positions[np.repeat(ends[place[head]], count) - np.repeat(count, count) + within].astype(np.int64) - order[:, 0]
            exact = np.ones(len(start), bool)
            for rank in range(1, terms.shape[1]):
                offset = order[:, rank]
                asked = rank < lengths[window]
                at = place[numbers[window, offset]] << 32 | np.maximum(start + offset, 0)
                exact &= ~asked | (keys[np.minimum(np.searchsorted(keys, at), len(keys) - 1)] == at)
                near = exact
                if slop:
                    next_key = keys[np.minimum(np.searchsorted(keys, at - np.minimum(slop, at & 0xFFFFFFFF)), len(keys) - 1)]
                    near = ~asked | ((next_key >> 32 == at >> 32) & (np.abs(next_key - at) <= slop))
                window, order, start, exact = window[near], order[near], start[near], exact[near]
            # A window must lie within one document.
            bounds = np.concatenate([[0], np.cumsum(size)])
            doc = np.searchsorted(bounds, start, side="right") - 1
            stop = start + lengths[window]
            inside = (start >= 0) & (stop <= bounds[np.minimum(doc + 1, len(size))])
            item, doc, start, stop, exact = (x[inside] for x in (owners[window], doc, start, stop, exact))
            if not len(doc):
                continue
            # Overlapping windows of one item become one match.
            order = np.lexsort((start, exact, item, doc))
            item, doc, start, stop, exact = (x[order] for x in (item, doc, start, stop, exact))
            new = np.append(True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > stop[:-1]))
            last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(last), batch.column("segment")[row].as_py())), pa.array(doc[new].astype(np.int32)),
                ids.take(pa.array(item[new])), pa.array((start - bounds[doc])[new].astype(np.int32)),
                pa.array((stop - bounds[doc])[last].astype(np.int32)), pa.array(exact[new]),
            ], ["segment", "row", "item_id", "first", "last", "exact"])


def find_matches(index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Places of benchmark words in the indexed documents.

    ``segment, row`` name the document, ``first`` and ``last`` its words from the
    first to before the last. A match is ``exact`` when ``window`` consecutive item
    words follow each other there; with ``slop``, matches where each word lies at
    most that many places off are returned too. An item of fewer words is one
    window; one without words matches nothing. Row ``item_id`` keeps its type.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    found = []
    for block in range(blocks):
        items = benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        owners, lengths, terms = _windows(items.combine_chunks(), window)
        ids = items.column("item_id").combine_chunks() if items.num_rows else pa.array([], items.schema.field("item_id").type)
        ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
        search = partial(_search, ids=ids, owners=owners, lengths=lengths, terms=terms, slop=slop)
        found.append(index.mapInArrow(search, f"segment long, row int, item_id {kind}, first int, last int, exact boolean"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids, contaminated``.

    ``n_hit`` counts the words inside an exact match and ``item_ids`` lists the
    matching items as text, sorted. Repeated rows are reported one by one.
    """
    index = build_index(docs)
    lengths = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("row", "of"))
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("first", "last"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda seen, x: F.struct((seen["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"], seen["to"]))).alias("n"),
                                 F.greatest(seen["to"], x["last"]).alias("to")))["n"]
    with short_batches(docs.sparkSession):  # a row of the index holds all words of a segment
        matches = stage(find_matches(index, benchmark, window), "matches")
    hits = (matches.groupBy("segment", "row")
            .agg(covered.alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (lengths.join(hits, ["segment", "row"], "left")
            .select(F.col("of.doc_ids").alias("doc_id"), F.col("of.lengths").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every document that repeats ten words or more of a benchmark item."""
    found = contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
