"""Byte-pair encoding by a lazily determinised transducer, and streaming decoding.

The last token of the encoding of every prefix of a piece determines the whole
encoding. The transducer reads a piece byte by byte and tracks the places where
a token may still begin, each with its position in the trie of tokens and the
token that ends before it. One such set is a state. States and transitions are
made when a text first needs them and are looked up from then on. A token leaves
the transducer once all live places agree on it.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded on their own.
PIECES = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: States, and pieces, that a process remembers before it starts afresh.
REMEMBERED = 300_000
#: Bytes read between two attempts to emit settled tokens.
EMIT_EVERY = 512

ROOT, NONE = 0, -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a vocabulary file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _State(dict):
    """Live places of the transducer; maps a byte to the next state and the last token up to that byte.

    A place is a trie node, the token that ends before it and the bytes read since.
    """

    __slots__ = ("owner", "places")

    def __init__(self, owner: Transducer, places: tuple[tuple[int, int, int], ...]):
        self.owner, self.places = owner, places

    def __missing__(self, byte: int) -> tuple[_State, int]:
        self[byte] = self.owner.move(self.places, byte)
        return self[byte]


class Transducer:
    """Encodes pieces by merge ranks: of all neighbouring parts the pair with the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.children: dict[tuple[int, int], int] = {}
        self.token_at = [NONE]
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                node = self.children.setdefault((node, byte), len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(NONE)
            self.token_at[node] = rank
        self.inner = {node for node, _ in self.children}  # where a longer token goes on
        self.spines: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.start = _State(self, ((ROOT, NONE, 0),))
        self.states = {self.start.places: self.start}
        self.pairs.clear()

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge completes a token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            at = ranked.index(min(ranked))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _spine(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """Parts that stood at one edge of a token while it was merged, each with the rank that absorbed it."""
        if (token, right) not in self.spines:
            part, absorbed, found = self.tokens[token], float("inf"), []
            while True:
                found.append((part, absorbed))
                if len(part) == 1:
                    break
                absorbed, part = self.ranks[part], self._halves(part)[right]
            self.spines[token, right] = found
        return self.spines[token, right]

    def _stand(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no parts at their common edge would have merged first."""
        if left == NONE:
            return True
        if (left, right) not in self.pairs:
            self.pairs[left, right] = not any(
                (rank := self.ranks.get(a + b)) is not None and rank < until_a and rank <= until_b
                for a, until_a in self._spine(left, True) for b, until_b in self._spine(right, False))
        return self.pairs[left, right]

    def move(self, places: tuple[tuple[int, int, int], ...], byte: int) -> tuple[_State, int]:
        """Next state and the last token of the encoding up to this byte."""
        last, after = NONE, []
        for node, before, length in places:
            child = self.children.get((node, byte))
            if child is not None:
                token = self.token_at[child]
                if last == NONE and token != NONE and self._stand(before, token):
                    last = token
                if child in self.inner:
                    after.append((child, before, length + 1))
        key = (*after, (ROOT, last, 0))
        if key not in self.states:
            self.states[key] = _State(self, key)
        return self.states[key], last

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.states) > REMEMBERED:
            self._forget()
        out: list[int] = []
        lasts: list[int] = []  # last token of each prefix that is not yet settled
        state, add = self.start, lasts.append
        for first in range(0, len(piece), EMIT_EVERY):
            if first:
                paths = [self._path(lasts, len(lasts) - length) for _, _, length in state.places]
                settled = 0
                while all(settled < len(path) and path[settled] == paths[0][settled] for path in paths):
                    settled += 1
                out += paths[0][:settled]
                del lasts[:sum(self.sizes[token] for token in paths[0][:settled])]
            for byte in piece[first:first + EMIT_EVERY]:
                state, last = state[byte]
                add(last)
        return (*out, *self._path(lasts, len(lasts)))

    def _path(self, lasts: list[int], end: int) -> list[int]:
        """Tokens of the unsettled bytes before ``end``."""
        path, sizes = [], self.sizes
        while end > 0:
            token = lasts[end - 1]
            path.append(token)
            end -= sizes[token]
        path.reverse()
        return path


class _Pieces(dict):
    """Token ids by piece, encoded on first sight."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        ids = self.transducer.encode(piece.encode())
        if len(piece) < 40:
            self[piece] = ids
        return ids


@cache
def _pieces(path: str) -> _Pieces:
    """The vocabulary of a file, read once in each process."""
    return _Pieces(Transducer(read_ranks(path)))


def _encode(batches: Iterator[pa.RecordBatch], path: str, pattern: str) -> Iterator[pa.RecordBatch]:
    pieces, split = _pieces(path), regex.compile(pattern).findall
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            ids = [np.fromiter(chain.from_iterable(map(pieces.__getitem__, split(text or ""))), np.int32)
                   for text in part.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                ["doc_id", "ids"])


def decode_stream(ids: Iterable[Sequence[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids that arrives in blocks, each character once its bytes are complete.

    A block may end within a character; the decoder keeps the open bytes as its
    state. Bytes that are no UTF-8 become U+FFFD.
    """
    read = codecs.getincrementaldecoder("utf-8")("replace").decode
    for block in ids:
        yield read(b"".join(map(tokens.__getitem__, block)))
    yield read(b"", True)


def _blocks(ids: pa.Array, size: int = 4096) -> Iterator[list[int]]:
    for first in range(0, len(ids), size):
        yield ids.slice(first, size).to_numpy().tolist()


@cache
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(path)
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            texts = ["".join(decode_stream(_blocks(x.values), tokens)) for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode(docs: DataFrame, ranks_path: str, pattern: str = PIECES) -> DataFrame:
    """``doc_id, ids``: the token ids of each text; null and empty texts have none."""
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, path=ranks_path, pattern=pattern),
                                                    "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, text``: the ids with the text they stand for."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, path=ranks_path),
                                                      "doc_id long, ids array<int>, text string")


def _both_ways(batches: Iterator[pa.RecordBatch], path: str, pattern: str) -> Iterator[pa.RecordBatch]:
    yield from _decode(_encode(batches, path, pattern), path)


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str = PIECES) -> DataFrame:
    """``doc_id, ids, text``: the ids of each text and the text they stand for, from one Python process a task."""
    return docs.select("doc_id", "text").mapInArrow(partial(_both_ways, path=ranks_path, pattern=pattern),
                                                    "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests cover the decimal ids joined by spaces and the decoded UTF-8 bytes.
    """
    return encode_and_decode(docs, ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; the ranks default to a file in ``TOKENIZER_DIR``."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_path)
