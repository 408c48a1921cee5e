"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are encoded in ascending doc_id order and follow each other without a
gap, each closed by an end id. A file holds a part of that stream in record
batches of two columns, ``tokens`` and ``mask``, both fixed-size lists. Batches
are not compressed, so a reader that maps a file into memory reaches any sequence
without copying. Only a file's last sequence is padded; ``mask`` is false there.
A second file beside it lists the documents and their lengths.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.llm.storage import new_folder, spread, stage

BATCH_SEQUENCES = 256


#: Parts of texts whose ids a process remembers before it forgets the later half, and their most characters.
REMEMBERED, LONGEST = 1 << 20, 64

_GAP, _BLANK = re.compile(r" (?=\S)"), re.compile(r"\s").search
_SPACE = "\u0120"  # how byte-level vocabularies write a space


class _Encoder:
    """Ids of texts by a file of the tokenizers library, which encodes each part of a text when it is first met.

    A byte-level tokenizer splits texts before every space that a visible character follows, so the parts
    between such places have the same ids wherever they stand. Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        split = made.get("pre_tokenizer") or {}
        self.in_parts = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
                         and not any(made.get(step) for step in ("normalizer", "truncation", "padding"))
                         and not made["model"].get("dropout") and all(token["special"] for token in made.get("added_tokens", [])))
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that begin with a space
        self.opens[[rank for token, rank in self.tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind.char, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of parts without white space, which are encoded as one text; each begins with its only space."""
        ids, = self._encode([" " + " ".join(parts)])
        first = np.flatnonzero(self.opens[np.frombuffer(ids, self.kind)]) * self.kind.itemsize
        edges = [*first.tolist(), len(ids)]
        self.known.update(zip(parts, map(ids.__getitem__, map(slice, edges, edges[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.in_parts:
            return [np.frombuffer(x, self.kind) for x in self._encode(texts)]
        if len(self.known) > REMEMBERED:  # the most frequent parts are met first
            for part in [*self.known][REMEMBERED // 2:]:
                del self.known[part]
        parts = [_GAP.split(text) for text in texts]
        heads = [x.pop(0) for x in parts]  # no space stands before them
        new = list(set().union(*parts).difference(self.known))
        plain = [part for part in new if not _BLANK(part)]
        if plain:
            self._learn(plain)
        other = [part for part in new if part not in self.known]
        found = self._encode(heads + [" " + part for part in other])
        self.known.update(zip(other, found[len(heads):]))
        ids = [np.frombuffer(b"".join([head, *map(self.known.__getitem__, x)]), self.kind) for head, x in zip(found, parts)]
        for part in new:
            if len(part) > LONGEST:
                del self.known[part]
        return ids


_encoder = cache(_Encoder)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named as Spark names it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def _new_file(store: fs.FileSystem, path: str, schema: pa.Schema) -> Iterator[pa.ipc.RecordBatchFileWriter]:
    """A file that appears under its name once complete, so that a repeated task leaves one whole file."""
    draft = f"{path}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(draft) as sink, pa.ipc.new_file(sink, schema) as writer:
        yield writer
    store.move(draft, path)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
    kind = pa.from_numpy_dtype(encoder.kind)
    store, root = open_folder(folder)
    schema = pa.schema({"tokens": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
    index = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
    documents = total = 0
    waiting = np.zeros(0, encoder.kind)
    size = length * BATCH_SEQUENCES

    def put(writer: pa.ipc.RecordBatchFileWriter, ids: np.ndarray) -> None:
        padded = np.pad(ids, (0, -len(ids) % length))
        mask = np.arange(len(padded)) < len(ids)
        writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(padded), length), pa.FixedSizeListArray.from_arrays(pa.array(mask), length)],
            schema=schema))

    with (_new_file(store, f"{root}/tokens-{part:05d}.arrow", schema) as tokens,
          _new_file(store, f"{root}/documents-{part:05d}.arrow", index) as lengths):
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = batch.slice(first, 64)
                texts = [text or "" for text in rows.column("text").to_pylist()]
                ids = [np.append(x, encoder.kind.type(end_id)) for x in encoder.encode(texts)]
                lengths.write_batch(pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([len(x) for x in ids])], schema=index))
                waiting = np.concatenate([waiting, *ids])
                documents, total = documents + len(ids), total + sum(map(len, ids))
                while len(waiting) >= size:
                    put(tokens, waiting[:size])
                    waiting = waiting[size:]
        if len(waiting):
            put(tokens, waiting)
    yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents], "tokens": [total]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files below ``folder``; returns ``part, documents, tokens`` of each file.

    ``folder`` must be reachable from all executors. ``tokenizer`` is a file of the
    tokenizers library; strings that name special tokens are encoded as plain
    text. Null texts count as empty and consist of the end id alone.
    """
    store, root = open_folder(folder)
    store.create_dir(root)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    write = partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id, length=length)
    return stage(ordered.mapInArrow(write, "part long, documents long, tokens long"), "token-files")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = open_folder(folder)
    for batch in batches:
        for part, start in zip(batch.column("part").to_pylist(), batch.column("start").to_pylist()):
            with (store.open_input_file(f"{root}/documents-{part:05d}.arrow") as source,
                  store.open_input_file(f"{root}/tokens-{part:05d}.arrow") as stream):
                index, tokens = pa.ipc.open_file(source).read_all(), pa.ipc.open_file(stream)
                lengths = index.column("n_tokens").to_numpy()
                sums, number, block, at = np.zeros(len(lengths), np.int64), 0, np.zeros(0, np.uint16), 0
                for row, left in enumerate(lengths):
                    check = 0
                    while left:
                        if at == len(block):
                            block, at, number = tokens.get_batch(number).column("tokens").values.to_numpy(), 0, number + 1
                        taken = block[at:at + left]
                        check, at, left = zlib.crc32(taken.astype("<u4").tobytes(), check), at + len(taken), left - len(taken)
                    sums[row] = check
                yield pa.RecordBatch.from_arrays(
                    [index.column("doc_id").combine_chunks(), pa.array(start + np.cumsum(lengths) - lengths), pa.array(lengths), pa.array(sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read from the files.

    ``start`` counts the ids of all documents before it; the checksum covers its
    ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.filter("documents > 0").select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return spread(starts).mapInArrow(partial(_read, folder=folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    The tokenizer defaults to a file in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark, "tokens")
    files = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer, end_id=0)
    return read_documents(files, folder)
