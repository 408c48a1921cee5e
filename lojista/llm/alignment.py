"""Alignment of the tokens that two tokenizers make of the same texts.

The tokens of many documents are merged in lockstep. The documents of a lot are cut into
lanes of equal length; one array holds the place of every lane in its A tokens, another
that in its B tokens. Each step compares where the two current tokens of every lane end,
emits a link and a cut for those that end together and moves the shorter side, or both,
one token on. Lanes that are through leave the arrays. A very long document has many
lanes, so it takes no more steps than others.

How often two ids are linked is counted over all documents. Each lot asks only for the
pairs that it holds, once each.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm.storage import spread, stage
from lojista.llm.word_ids import WordIds, byte_level, spaced_pieces, word_ids
from lojista.llm.words import row_chunks, text_buffers

#: Bytes of text in a lot and in a lane.
LOT, LANE = 1 << 20, 512


def merge(a_ends: np.ndarray, b_ends: np.ndarray, lane: int = LANE) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens that end together, in order.

    Both arguments have the end of each token in one run of bytes and rise to the same last end.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.append(np.arange(0, a_ends[-1], lane), a_ends[-1])
    a, b = (np.searchsorted(ends, edges[:-1], side="right") for ends in (a_ends, b_ends))
    a_ends, b_ends = (np.append(ends, np.iinfo(np.int64).max) for ends in (a_ends, b_ends))
    stop, links = edges[1:], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = (a_end == b_end) & (a_end <= stop)
        links.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = (np.maximum(a_end, b_end) <= stop) & (np.minimum(a_end, b_end) < stop)
        a, b, stop = a[going], b[going], stop[going]
    partner = np.full(len(a_ends), -1)
    for a, b in links:
        partner[a] = b
    found = np.flatnonzero(partner >= 0)
    return found, partner[found]


class Lot:
    """Tokens and links of some documents, one after the other."""

    def __init__(self, texts: list[str | None], words: WordIds):
        sides, exact = words([" " + text if text else "" for text in texts])
        sides = [[x if whole else x[:0] for x, whole in zip(ids, exact)] for ids in sides]
        a_side, b_side = words.vocabularies
        self.counts = [np.array([len(x) for x in ids], np.int64) for ids in sides]
        self.a, self.b = (np.concatenate([*ids, np.zeros(0, side.kind)]).astype(np.int64) for side, ids in zip((a_side, b_side), sides))
        self.a_last, self.b_last = merge(np.cumsum(a_side.sizes[self.a]), np.cumsum(b_side.sizes[self.b]))
        #: Where the links of each document begin, and one more.
        self.links = np.searchsorted(self.a_last, np.concatenate([[0], np.cumsum(self.counts[0])]))

    def groups(self) -> list[bytes]:
        """The ids between the cuts of each document, as ``a1,a2|b1;a3|b2,b3``."""
        a_index, b_index = np.arange(len(self.a)), np.arange(len(self.b))
        a_group, b_group = np.searchsorted(self.a_last, a_index), np.searchsorted(self.b_last, b_index)
        at = np.concatenate([a_index + np.append(0, self.b_last + 1)[a_group], b_index + self.a_last[b_group] + 1])
        ids, marks = np.zeros(len(at), np.int64), np.full(len(at), ord(","), np.uint8)
        ids[at] = np.concatenate([self.a, self.b])
        marks[at[self.a_last]], marks[at[len(self.a) + self.b_last]] = ord("|"), ord(";")
        most = int(ids.max(initial=0))
        names = np.arange(most + 1).astype(f"S{len(str(most))}")
        letters = np.zeros((len(names), names.itemsize + 1), np.uint8)
        letters[:, :-1] = names.view(np.uint8).reshape(len(names), -1)
        sizes = (letters > 0).sum(axis=1)
        rows = letters[ids]
        rows[np.arange(len(ids)), sizes[ids]] = marks
        text = rows[rows > 0].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[ids] + 1)])[np.concatenate([[0], np.cumsum(self.counts[0] + self.counts[1])])]
        return [text[first:last - 1] if first < last else b"" for first, last in zip(ends, ends[1:])]


def _lots(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[tuple[pa.RecordBatch, Lot]]:
    words = word_ids(byte_level(a_path), spaced_pieces(b_path))
    for batch in batches:
        _, offsets = text_buffers(batch.column("text"))
        for first, last in row_chunks(offsets, LOT):
            rows = batch.slice(first, last - first)
            yield rows, Lot(rows.column("text").to_pylist(), words)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def _aligned(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    for rows, lot in _lots(batches, a_path, b_path):
        links = np.diff(lot.links)
        firsts = [np.repeat(np.cumsum(n) - n, links) for n in lot.counts]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), _lists(lot.a, lot.counts[0]), _lists(lot.b, lot.counts[1]),
             _lists(lot.a_last - firsts[0], links), _lists(lot.b_last - firsts[1], links)],
            ["doc_id", "a_ids", "b_ids", "a_last", "b_last"])


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_last, b_last`` of each text.

    The last two are the positions of the A and B tokens that end together: each such pair is
    linked and closes a group. ``a_path`` is a byte-level vocabulary of the tokenizers library,
    ``b_path`` a sentencepiece model that puts a space before each text; the A side gets
    that space too. Null and empty texts, and texts that either side can't give back byte by byte, have no tokens.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_aligned, a_path=a_path, b_path=b_path), "doc_id long, a_ids array<int>, b_ids array<int>, a_last array<int>, b_last array<int>")


def _place_kind(pairs: int) -> type:
    """Number type for a place among so many pairs."""
    return np.uint16 if pairs <= 1 << 16 else np.uint32


def _summaries(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    """One row for each lot: a summary of each document, the lot's distinct pairs, and each link as a place among these."""
    for rows, lot in _lots(batches, a_path, b_path):
        index, pairs = pd.factorize(lot.a[lot.a_last] << 32 | lot.b[lot.b_last])
        counts = np.bincount(index, minlength=len(pairs))
        digests = [hashlib.sha256(text).hexdigest() if text else "" for text in lot.groups()]
        docs = pa.StructArray.from_arrays(
            [rows.column("doc_id"), *(pa.array(n) for n in (*lot.counts, np.diff(lot.links))), pa.array(digests, pa.string())],
            ["doc_id", "n_a", "n_b", "n_links", "groups_sha256"])
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
             *(pa.array([x], pa.list_(pa.int64())) for x in (pairs, counts)), pa.array([index.astype(_place_kind(len(pairs))).tobytes()], pa.binary())],
            ["docs", "pairs", "counts", "links"])


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            docs, found = (batch.column(name).slice(row, 1).flatten() for name in ("docs", "found"))
            doc_id, n_a, n_b, n_links, digest = docs.flatten()
            places, totals, best = (x.to_numpy(zero_copy_only=False) for x in found.flatten())
            total, top = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
            total[places], top[places] = totals, best
            index = np.frombuffer(batch.column("links")[row].as_buffer(), _place_kind(len(places)))
            bounds = np.concatenate([[0], np.cumsum(n_links.to_numpy())])
            sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x[index])])[bounds])) for x in (top, total)]
            yield pa.RecordBatch.from_arrays([doc_id, n_a, n_b, n_links, n_links, *sums, digest],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def score_alignment(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well the tokens of each text agree with how they are linked elsewhere.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. The count of a link is how
    many links of all documents join the same two ids; ``n_best`` links have the highest count of their B id, ties
    included. ``groups_sha256`` is the checksum of the text of :meth:`Lot.groups`, empty without tokens. Repeated rows are counted and
    returned one by one.
    """
    lots = stage(docs.select("doc_id", "text").mapInArrow(
        partial(_summaries, a_path=a_path, b_path=b_path),
        "docs array<struct<doc_id:long,n_a:long,n_b:long,n_links:long,groups_sha256:string>>, pairs array<long>, counts array<long>, links binary")
        .withColumn("lot", F.expr("uuid()")), "lots")
    asked = lots.select("lot", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select(
        "lot", "place", F.col("pair.pairs").alias("pair"), F.col("pair.counts").alias("n"))
    totals = stage(asked.groupBy("pair").agg(F.sum("n").alias("total")), "pairs")
    b_id = F.col("pair").bitwiseAND((1 << 32) - 1)
    best = totals.groupBy(b_id.alias("b_id")).agg(F.max("total").alias("most"))
    rated = totals.join(best, b_id == F.col("b_id")).select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    found = asked.select("lot", "place", "pair").join(rated, "pair").groupBy("lot").agg(
        F.collect_list(F.struct("place", "total", "best")).alias("found"))
    nothing = F.array().cast(found.schema["found"].dataType)
    return spread(lots.select("lot", "docs", "links").join(found, "lot", "left").select(
        "docs", F.coalesce("found", nothing).alias("found"), "links")).mapInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def run_score_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All documents under a byte-level and a sentencepiece vocabulary from ``folder``, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return score_alignment(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
