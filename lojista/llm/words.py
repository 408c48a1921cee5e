"""Words of Arrow text columns as 64-bit hashes, computed for whole batches.

A word is a maximal run of word bytes of the lower-cased UTF-8 text; only A-Z
are lower-cased. Hashes are polynomial in the bytes and mixed at the end, so
equal words hash alike in every task and, at 64 bits, different words of one
corpus practically never do. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _word_bytes(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first:last + 1] = False
    return table


#: Words end at white space only.
SPACED = _word_bytes([(0x20, 0x20), (0x09, 0x0D)])
#: Words hold digits, letters and all characters beyond ASCII.
ALPHANUMERIC = _word_bytes([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE, dtype=np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        steps[0] = inverse[0] = 1
        _powers[:] = [np.cumprod(steps), np.cumprod(inverse)]
    return _powers[0], _powers[1]


def slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, for steps that need much more memory than the rows themselves."""
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row (one more at the end)."""
    column = column.cast(pa.large_string()) if column.type != pa.large_string() else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of 64-bit values; equal spans hash alike wherever they stand."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_edges(low: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``edges`` are the offsets where rows begin, which also end words."""
    inside = word_bytes[low]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = edges[:-1] < edges[1:]
    heads, tails = edges[:-1][filled], edges[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive rows, and where each row's words begin (one more at the end)."""
    low, edges = _LOWER[raw[offsets[0]:offsets[-1]]], offsets - offsets[0]
    starts, ends = word_edges(low, edges, word_bytes)
    return span_hashes(_BYTE_VALUES[low], starts, ends), np.searchsorted(starts, edges)


def text_words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, word hashes, word offsets)`` of bounded runs of rows."""
    raw, offsets = text_buffers(column)
    for first, last in row_chunks(offsets):
        hashes, bounds = hash_words(raw, offsets[first:last + 1], word_bytes)
        yield first, hashes, bounds


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:n + k]
    return mix(out)


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive 64-bit values, as :func:`span_hashes` gives it."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * inverse[:n])


def byte_values(raw: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, to hash runs of bytes as they are."""
    return _BYTE_VALUES[raw]


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    least, width = values, 1
    while 2 * width <= size:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:len(least) - (size - width)], least[size - width:]) if width < size else least


_PLACE_BITS = np.uint64(20)
_BLOCK = 1 << 19


def stretches(values: np.ndarray, edges: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings of ``length`` values that share a key: ``(begin, stop, row, key, own)``.

    ``edges`` are the offsets where rows begin and one more; strings don't cross them. The key of a string is the smallest hash of
    the runs of ``gram`` values within it, so equal strings have equal keys. A stretch has the
    strings that begin from ``begin`` to before ``stop``; ``own`` tells that two of these may be equal.
    """
    if len(values) > _BLOCK + length:
        parts = []
        for low in range(0, len(values), _BLOCK):
            part = values[low:low + _BLOCK + length - 1]
            begin, stop, *rest = stretches(part, np.clip(edges - low, 0, len(part)), length, gram)
            parts.append((begin + low, stop + low, *rest))
        return tuple(map(np.concatenate, zip(*parts)))
    span, places = length - gram + 1, (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    row = np.flatnonzero(np.diff(edges) >= length)
    if not len(row):
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, bool))
    starts, ends = edges[row], edges[row + 1] - length + 1
    hashes = rolling_hashes(values, gram)
    least = least_in_windows(hashes & ~places | np.arange(len(hashes), dtype=np.uint64), span)
    keys = least >> _PLACE_BITS
    begin = np.unique(np.concatenate([starts, np.flatnonzero(keys[1:] != keys[:-1]) + 1, ends]))
    stop, owner = np.append(begin[1:], len(keys)), np.searchsorted(starts, begin, side="right") - 1
    inside = (owner >= 0) & (begin < ends[owner])
    begin, stop, owner = begin[inside], stop[inside], owner[inside]
    parts = -(-(stop - begin) // span)  # repetitive text may keep a key for longer
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begin, stop, owner = np.repeat(begin, parts) + part * span, np.repeat(stop, parts), np.repeat(owner, parts)
        stop = np.minimum(stop, begin + span)
    return begin, stop, row[owner], keys[begin], (least[begin] & places) != (least[stop - 1] & places)
