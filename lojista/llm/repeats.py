"""Repeated byte strings of a corpus, found with suffix arrays.

Strings of at least ``length`` bytes count. The corpus is too large for one suffix array,
so equal strings are first brought together:

1. Each start of ``length`` bytes gets a key: the smallest hash of the short runs of bytes
   within them. Equal strings have equal keys. Neighbouring starts mostly share a key and form a
   stretch, so a table of stretches is far smaller than the texts.
2. Stretches whose key occurs once are dropped. Equal ones are merged, so thousands of
   copies of a document cost no more than one.
3. The stretches of each key are sorted as suffixes, with the length of the common prefix
   between neighbours. A scan with a stack finds the intervals of suffixes that share a prefix. Those
   whose suffixes follow different bytes can't be extended to the left: they are the
   maximal repeats. They form a tree, which holds all places of each.

A key with very many different stretches, such as a phrase that a third of all documents
hold, would fill one task. Its strings are compared through Spark's own grouping instead, one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm.storage import discard, stage
from lojista.llm.words import CHUNK_BYTES, byte_values, rolling_hashes, row_chunks, slices, span_hashes, stretches, text_buffers

#: Bytes of the runs whose smallest hash is a key; smaller for short strings.
GRAM = 40
#: Different stretches of one key that one task sorts.
SORTED = 4096


def _blocks(offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, int]]:
    """Byte offsets of rows that are searched together, and the first row; a long row comes in overlapping parts."""
    for first, last in row_chunks(offsets):
        low, high = offsets[first], offsets[last]
        for start in range(low, max(high, low + 1), CHUNK_BYTES) if last == first + 1 else [low]:
            stop = min(high, start + CHUNK_BYTES + length - 1) if last == first + 1 else high
            yield (np.array([start, stop]) if last == first + 1 else offsets[first:last + 1]), first


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``doc_id, tag, key, stretch, first, starts, own`` of all stretches.

    ``stretch`` is a hash of the bytes, ``first`` their offset and ``starts`` the number of strings that begin
    there. ``own`` tells that two of these may be equal.
    """
    gram = min(GRAM, -(-length // 4))
    for batch in batches:
        raw, offsets = text_buffers(batch.column("text"))
        for edges, row in _blocks(offsets, length):
            values = byte_values(raw[edges[0]:edges[-1]])
            begin, stop, owner, keys, own = stretches(values, edges - edges[0], length, gram)
            rows = row + owner
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(taken), batch.column("tag").take(taken), pa.array(keys.view(np.int64)),
                 pa.array(span_hashes(values, begin, stop + length - 1).view(np.int64)), pa.array(begin + edges[0] - offsets[rows]),
                 pa.array((stop - begin).astype(np.int32)), pa.array(own)],
                ["doc_id", "tag", "key", "stretch", "first", "starts", "own"])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in (part for whole in batches for part in slices(whole, 256)):
        raw, offsets = text_buffers(batch.column("text"))
        wanted = batch.column("wanted")
        owner = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        key, stretch, first, starts, copies = wanted.flatten().flatten()
        begin = offsets[owner] + first.to_numpy()
        text = [raw[a:b].tobytes() for a, b in zip(begin, begin + starts.to_numpy() + length - 1)]
        yield pa.RecordBatch.from_arrays([key, stretch, starts, copies, pa.array(text, pa.binary())], ["key", "stretch", "starts", "copies", "bytes"])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, dealt so that no key is split."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column("key")[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def prefix_intervals(prefixes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``first, last, length`` of each interval of sorted suffixes that share a longer prefix than their surroundings.

    ``prefixes[i]`` is the length that suffix ``i`` shares with the one before; it is 0 where a group begins.
    """
    stack: list[tuple[int, int]] = []
    for place, shared in enumerate([*prefixes.tolist(), 0]):
        first = place - 1
        while stack and stack[-1][1] > shared:
            first, held = stack.pop()
            yield first, place - 1, held
        if shared and (not stack or stack[-1][1] < shared):
            stack.append((first, shared))


def _sorted_tails(raw: np.ndarray, begin: np.ndarray, rest: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of some suffixes by group and bytes, and how many bytes each shares with the one before."""
    width = -(-(int(rest.max()) + 1) // 8) * 8
    tails = np.lib.stride_tricks.sliding_window_view(np.append(raw, np.zeros(width, np.uint8)), width)[begin]
    tails[np.arange(width) >= rest[:, None]] = 0
    order = np.lexsort((rest, *tails.view(">u8").T[::-1], group))
    tails, rest = tails[order], rest[order]
    apart = tails[1:] != tails[:-1]
    shared = np.where(apart.any(axis=1), apart.argmax(axis=1), width)
    return order, np.append(0, np.minimum(shared, np.minimum(rest[1:], rest[:-1])))


def _maximal(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``stretch, offset, size, repeat, parent`` of each place of a maximal repeat among the stretches of a key."""
    for table in _whole_keys(batches):
        columns = {name: table.column(name).to_numpy() for name in ("stretch", "starts", "copies")}
        raw, edges = text_buffers(pa.concat_arrays(table.column("bytes").chunks).cast(pa.large_binary()).view(pa.large_string()))
        rows, starts, copied = np.arange(table.num_rows), columns["starts"], np.flatnonzero(columns["copies"] > 1)
        # A stretch with copies repeats as a whole, so its first suffix stands there twice.
        owner = np.concatenate([np.repeat(rows, starts), copied])
        offset = np.concatenate([np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts), np.zeros(len(copied), np.int64)])
        twin = np.arange(len(owner)) >= starts.sum()
        begin = edges[owner] + offset
        values = byte_values(raw[:edges[-1]])
        head = rolling_hashes(values, length)[begin]
        before = np.where(offset > 0, raw[np.maximum(begin, 1) - 1].astype(np.int16), -1)

        # Suffixes with equal heads that follow different bytes, or open a stretch.
        order = np.argsort(head, kind="stable")
        head, left = head[order], before[order]
        same = head[1:] == head[:-1]
        differ = same & ((left[1:] != left[:-1]) | (left[1:] < 0))
        group = np.concatenate([[0], np.cumsum(~same)])
        kept = np.isin(group, group[1:][differ])
        order, group = order[kept], group[kept]
        if not len(order):
            continue
        owner, offset, twin, begin, before = owner[order], offset[order], twin[order], begin[order], before[order]
        order, shared = _sorted_tails(raw, begin + length, edges[owner + 1] - begin - length, group)
        owner, offset, twin, begin, before, group = (x[order] for x in (owner, offset, twin, begin, before, group))
        inner = np.append(False, group[1:] == group[:-1])
        turns = np.cumsum(inner & ((before != np.roll(before, 1)) | (before < 0)))
        found = np.array([x for x in prefix_intervals(np.where(inner, shared + length, 0)) if turns[x[1]] > turns[x[0]]], np.int64).reshape(-1, 3)
        first, last, size = found[np.argsort(found[:, 2], kind="stable")].T
        names = span_hashes(values, begin[first], begin[first] + size).view(np.int64)
        # From short to long repeats, so that each place ends up with its longest one.
        longest, parents = np.full(len(begin), -1), np.full(len(size), -1)
        for number, (low, high) in enumerate(zip(first.tolist(), last.tolist())):
            parents[number] = longest[low]
            longest[low:high + 1] = number
        at = np.flatnonzero((longest >= 0) & ~twin)
        longest, parent = longest[at], parents[longest[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns["stretch"][owner[at]]), pa.array(offset[at].astype(np.int32)), pa.array(size[longest].astype(np.int32)),
             pa.array(names[longest]), pa.array(names[parent], mask=parent < 0)], ["stretch", "offset", "size", "repeat", "parent"])


def _each_start(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``stretch, offset, repeat, copies`` of each string of ``length`` bytes."""
    for batch in batches:
        raw, edges = text_buffers(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string()))
        starts = batch.column("starts").to_numpy()
        owner = pa.array(np.repeat(np.arange(len(starts)), starts))
        offset = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
        heads = rolling_hashes(byte_values(raw[edges[0]:edges[-1]]), length)[edges[owner.to_numpy()] - edges[0] + offset]
        yield pa.RecordBatch.from_arrays([batch.column("stretch").take(owner), pa.array(offset.astype(np.int32)), pa.array(heads.view(np.int64)),
                                          batch.column("copies").take(owner)], ["stretch", "offset", "repeat", "copies"])


def _tagged(docs: DataFrame) -> DataFrame:
    """Documents with a ``tag`` that tells apart those that share a doc_id."""
    return docs.withColumn("tag", F.hash("text"))


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["_doc"]) & (left["tag"] == right["_tag"])


def _search(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The places ``doc_id, tag, first`` of each ``stretch``, and the repeats within the different ones."""
    docs = _tagged(docs.select("doc_id", "text"))
    every = stage(docs.mapInArrow(partial(_stretches, length=length),
                                  "doc_id long, tag int, key long, stretch long, first long, starts int, own boolean"), "stretches")
    keys = every.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("own").alias("own")).filter("n > 1 or own").select("key")
    shared = stage(every.join(keys, "key", "left_semi").drop("own"), "shared")
    discard(every)
    distinct = stage(shared.groupBy("key", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "tag", "first", "starts")).alias("at")),
                     "distinct")
    wide = distinct.groupBy("key").count().filter(F.col("count") > SORTED).select("key")

    wanted = distinct.groupBy(F.col("at.doc_id").alias("_doc"), F.col("at.tag").alias("_tag")).agg(
        F.collect_list(F.struct("key", "stretch", "at.first", "at.starts", "copies")).alias("wanted"))
    texts = stage(docs.join(wanted, _same_document(docs, wanted)).select("text", "wanted").mapInArrow(
        partial(_cut_out, length=length), "key long, stretch long, starts int, copies long, bytes binary"), "texts")
    wide = stage(wide, "wide")
    found = texts.join(wide, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_maximal, length=length), "stretch long, offset int, size int, repeat long, parent long")
    if not wide.isEmpty():
        single = stage(texts.join(wide, "key", "left_semi").dropDuplicates(["stretch"]).mapInArrow(
            partial(_each_start, length=length), "stretch long, offset int, repeat long, copies long"), "single")
        equal = single.groupBy("repeat").agg(F.sum("copies").alias("n")).filter("n > 1").select("repeat")
        found = found.union(single.join(equal, "repeat", "left_semi").select("stretch", "offset", F.lit(length).alias("size"), "repeat", F.lit(None).cast("long")))
    found = stage(found, "repeats")
    for table in (distinct, texts):
        discard(table)
    return shared.select("stretch", "doc_id", "tag", "first"), found


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``repeat, parent, size, doc_id, tag, start`` of every place of a maximal repeat of ``length`` bytes or more.

    A place is listed once, under the longest repeat that begins there. ``parent`` is the next shorter repeat that
    begins this one, so the places of a repeat are its own and those of all repeats below it.
    Texts are taken as UTF-8 bytes and compared as they are; repeats never cross documents. ``repeat`` is a
    hash of the repeated bytes, ``size`` their number and ``start`` the offset of the place. ``tag`` tells
    apart documents that share a doc_id. A repeat is followed through one stretch of text at a time:
    longer ones come as several that overlap. Null and short texts have none.
    """
    shared, found = _search(docs, length)
    return shared.join(found, "stretch").select("repeat", "parent", "size", "doc_id", "tag", (F.col("first") + F.col("offset")).alias("start"))


def _joined(places: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, first, last`` of the spans that the (start, size) of each row cover, without overlaps."""
    row = np.repeat(np.arange(len(places)), places.fill_null([]).value_lengths().to_numpy())
    start, size = (x.to_numpy() for x in places.flatten().flatten())
    if not len(row):
        return row, start, start
    shift = row * int((start + size).max() + 1)  # rows lie one after the other
    order = np.argsort(start + shift, kind="stable")
    first, last = (start + shift)[order], np.maximum.accumulate((start + size + shift)[order])
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
    row = row[order][new]
    return row, first[new] - shift[order][new], last[np.append(new[1:], len(last)) - 1] - shift[order][new]


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``stretch, offset, size`` of all that the places in each stretch cover."""
    for batch in batches:
        row, first, last = _joined(batch.column("places"))
        yield pa.RecordBatch.from_arrays([batch.column("stretch").take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array((last - first).astype(np.int32))],
                                         ["stretch", "offset", "size"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``kept`` bytes and ``removed`` spans of each text, beside the text."""
    for batch in (part for whole in batches for part in slices(whole, 256)):
        raw, offsets = text_buffers(batch.column("text"))
        row, first, last = _joined(batch.column("places"))
        bounds, kept = np.searchsorted(row, np.arange(batch.num_rows + 1)), []
        for low, high, begin, end in zip(bounds, bounds[1:], offsets, offsets[1:]):
            starts, stops = [begin, *(begin + last[low:high])], [*(begin + first[low:high]), end]
            kept.append(b"".join(raw[a:b].tobytes() for a, b in zip(starts, stops)))
        spans = pa.StructArray.from_arrays([pa.array(first.astype(np.int64)), pa.array(last.astype(np.int64))], ["first", "last"])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(kept, pa.binary()),
                                          pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)], ["doc_id", "text", "kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, text`` with the bytes ``kept`` and the spans ``removed`` (``first`` to before ``last``).

    Every byte within a string of ``length`` bytes that also starts elsewhere is removed, from all of its
    places. What is kept may split a character. Null texts have no bytes. Repeated rows are copies of each other.
    """
    shared, found = _search(docs, length)
    covered = found.groupBy("stretch").agg(F.collect_list(F.struct("offset", "size")).alias("places")).mapInArrow(
        _covered, "stretch long, offset int, size int")
    places = shared.join(covered, "stretch").groupBy(F.col("doc_id").alias("_doc"), F.col("tag").alias("_tag")).agg(
        F.collect_list(F.struct((F.col("first") + F.col("offset")).alias("start"), F.col("size").cast("long").alias("size"))).alias("places"))
    docs = _tagged(docs.select("doc_id", "text"))
    return docs.join(places, _same_document(docs, places), "left").select("doc_id", "text", "places").mapInArrow(
        _remove, "doc_id long, text string, kept binary, removed array<struct<first:long,last:long>>")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur more than once."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"]).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
