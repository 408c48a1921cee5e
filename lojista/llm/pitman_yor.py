"""Scores of texts under a hierarchical Pitman-Yor model.

Every context of up to two preceding words is a restaurant whose dishes are the words
that follow it (lower-cased A-Z, split at white space; an end closes each text). It
shares its parent, the context without its first word, with its siblings. Customers of
the longest contexts are the places in the training texts; those of shorter ones are
the tables of the contexts below. A new table of the context without words gets its word
by its spelling, byte by byte, under a model of the same kind with contexts of up to five
bytes, which learns from each distinct training word once.

A restaurant, its parents and their dishes all share the nearest preceding sign, except for
the one context without signs. Places are therefore dealt out by that sign, and each share is
seated by Gibbs sampling over all its orders at once. Between rounds, only tables and
probabilities of the context without signs pass between shares. Places travel packed, with
short numbers for frequent signs, and are read anew from the texts in each round. Independent
chains are averaged. What is to be scored but was never seen is a dish without customers, so its
probability comes from the same formula.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm.storage import discard, stage
from lojista.llm.words import SPACED, hash_words, mix, row_chunks, text_buffers, word_edges

#: Preceding words and, in spellings, preceding bytes that a prediction sees.
WORDS, BYTES = 2, 5
END = 9  # a tab, which no word holds
DISCOUNT, STRENGTH = 0.7, 1.0
#: Customers up to which the number of tables is drawn from its exact distribution.
EXACT = 64
#: Frequent signs that travel as a short number; others travel as they are.
NUMBERED = 1 << 18
#: Places that are seated together, on average, and bytes of text that are packed together.
SHARE, PART = 2_000_000, 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SLOTS = np.int64((1 << 21) - 1)
_PACKED = "share int, part long, kind int, data binary"
_PLACES, _ROWS, _SIGNS = range(3)


def _keys(order: int) -> list[str]:
    """Columns of a context of ``order`` signs and the sign after it, ``g0``."""
    return [f"g{back}" for back in range(order, -1, -1)]


def _pack(*values: object) -> bytes:
    raw = pickle.dumps(values, 5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))


def _places(bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """For each sign of some sequences and their ends, where the signs of ``_keys`` stand; ends stand behind all signs."""
    sizes, index, last = np.diff(bounds), np.arange(len(bounds) - 1), bounds[-1]
    stream = np.full(last + len(sizes) * (order + 1), last, np.int32)
    stream[np.arange(last) + np.repeat((order + 1) * index + order, sizes)] = np.arange(last)
    at = np.arange(last + len(sizes)) + np.repeat(order * (index + 1), sizes + 1)
    return [stream[at - back] for back in range(order, -1, -1)]


def _message(rows: list[tuple]) -> pa.RecordBatch:
    """``share, part, kind, data`` of some packed data; those that stay where they are have no share."""
    fields = [("share", pa.int32()), ("part", pa.int64()), ("kind", pa.int32()), ("data", pa.binary())][-len(rows[0]):]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])


#: Rows of a part, its signs, where the signs of each place stand among them, and the places of each row.
Part = tuple[int, int, np.ndarray, list[np.ndarray], np.ndarray]


def _read_words(batch: pa.RecordBatch, order: int) -> Iterator[Part]:
    raw, offsets = text_buffers(batch.column("text"))
    for first, last in row_chunks(offsets, PART):
        hashes, bounds = hash_words(raw, offsets[first:last + 1], SPACED)
        yield first, last, np.append(hashes.view(np.int64), END), _places(bounds, order), np.diff(bounds) + 1


def _read_letters(batch: pa.RecordBatch, order: int) -> Iterator[Part]:
    raw, offsets = text_buffers(batch.column("text").cast(pa.large_binary()).view(pa.large_string()))
    for first, last in row_chunks(offsets, PART):
        bounds = offsets[first:last + 1] - offsets[first]
        yield first, last, np.append(raw[offsets[first]:offsets[last]].astype(np.int64), END), _places(bounds, order), np.diff(bounds) + 1


def _read_grams(batch: pa.RecordBatch, order: int) -> Iterator[Part]:
    rows = batch.num_rows
    yield (0, rows, np.concatenate([batch.column(key).to_numpy() for key in _keys(order)]),
           [np.arange(rows) + i * rows for i in range(order + 1)], np.ones(rows, np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``g0, n, spelling`` of the words of some texts and of their end, the empty word."""
    for batch in batches:
        raw, offsets = text_buffers(batch.column("text"))
        learned = batch.column("n").to_numpy()
        for first, last in row_chunks(offsets, PART):
            rows = offsets[first:last + 1]
            hashes, edges = hash_words(raw, rows, SPACED)
            distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            n = np.bincount(which, np.repeat(learned[first:last], np.diff(edges)), len(distinct))
            low = _LOWER[raw[rows[0]:rows[-1]]]
            starts, ends = (x[at] for x in word_edges(low, rows - rows[0], SPACED))
            bounds = np.concatenate([[0], np.cumsum(ends - starts), [np.sum(ends - starts)]])
            letters = low[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-2], ends - starts)]
            spelled = pa.Array.from_buffers(pa.binary(), len(at) + 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([pa.array(np.append(distinct.view(np.int64), END)), pa.array(np.append(n, learned[first:last].sum()).astype(np.int64)),
                                              spelled], ["g0", "n", "spelling"])


def _partitions() -> np.ndarray:
    """Weight of seating n customers at t tables, for n and t up to ``EXACT``."""
    table = np.zeros((EXACT + 1, EXACT + 1))
    table[0, 0] = 1
    for n in range(EXACT):
        table[n + 1] = table[n] * np.maximum(n - DISCOUNT * np.arange(EXACT + 1), 0) + np.append(0, table[n, :-1])
    return table


_WEIGHTS = _partitions().T.copy()


def seat(rng: np.random.Generator, customers: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Draw how many tables the customers of each dish take.

    The chance of t tables is proportional to ``pull ** t`` times the weight of all
    seatings at t tables. Beyond ``EXACT`` customers the normal limit of that
    distribution is drawn from.
    """
    tables = np.minimum(customers, 1).astype(np.int32)
    two = np.flatnonzero(customers == 2)
    pulled = pull[two]
    tables[two] += rng.random(len(two), np.float32) * (1 - DISCOUNT + pulled) < pulled
    some = np.flatnonzero((customers > 2) & (customers <= EXACT))
    n, pulled, low = customers[some], pull[some], 2
    while low < EXACT:
        high = min(2 * low, EXACT)
        band = np.flatnonzero((n > low) & (n <= high))
        for first in range(0, len(band), 1 << 12):
            part = band[first:first + (1 << 12)]
            step, weights = pulled[part], _WEIGHTS[1:high + 1].take(n[part], 1)
            if step.max() < 1000:  # no power is too large for a number
                powers = np.ones(len(part))
                for t in range(1, high):
                    powers *= step
                    weights[t] *= powers
                    weights[t] += weights[t - 1]
            else:
                with np.errstate(divide="ignore"):
                    weights = np.log(weights) + np.arange(high)[:, None] * np.log(np.maximum(step, 1e-290))
                weights = np.cumsum(np.exp(weights - weights.max(0)), 0)
            tables[some[part]] = 1 + np.count_nonzero(weights[:-1] <= rng.random(len(part)) * weights[-1], 0)
        low = high
    large = np.flatnonzero(customers > EXACT)
    if len(large):
        n, a = customers[large].astype(float), np.maximum(pull[large], 1e-290)
        ratio = np.log(n / a)
        x = np.minimum(-ratio / (1 - DISCOUNT), -np.log1p(n / a))  # log of y in a (1 - y) y^(d - 1) = n
        for _ in range(12):
            rest = -np.expm1(x)
            slope = (1 - rest) / rest + 1 - DISCOUNT
            x = x + (np.log(rest) - (1 - DISCOUNT) * x - ratio) / slope
        y = np.exp(x)
        mean = a / DISCOUNT * -np.expm1(DISCOUNT * x)
        spread = np.sqrt(np.maximum(mean - n / (1 - np.expm1(x) * (1 - DISCOUNT) / np.maximum(y, 1e-300)), 0))
        tables[large] = np.clip(np.rint(rng.normal(mean, spread)), 1, n)
    return tables


class Signs:
    """Numbers of the frequent signs, and what is known of these signs."""

    def __init__(self, signs: np.ndarray, n: np.ndarray, spell: np.ndarray, chance: np.ndarray):
        order = np.lexsort((signs, -n))
        order = order[np.sort(np.unique(signs[order] & _SLOTS, return_index=True)[1])]  # one for each slot
        self.signs, self.n, self.spell, self.chance = signs[order], n[order], spell[order], chance[order]

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(_SLOTS + 1, np.int32)
        slots[self.signs & _SLOTS] = np.arange(len(self.signs))
        return slots

    def numbers(self, signs: np.ndarray) -> np.ndarray:
        """Number of each sign; those without one have the number after the last."""
        found = self._slots[signs & _SLOTS]
        return np.where(self.signs[found] == signs, found, np.int32(len(self.signs))) if len(self.signs) else found


def _shares(signs: np.ndarray, shares: int) -> np.ndarray:
    return (mix(signs.view(np.uint64)) % np.uint64(shares)).astype(np.uint16)


def _deal(batches: Iterator[pa.RecordBatch], read: Callable, order: int, known: Signs, shares: int, scored: bool) -> Iterator[pa.RecordBatch]:
    """Packed places of some rows by share. Rows that teach nothing count only if they are to be scored."""
    part = TaskContext.get().partitionId() << 32
    for batch in batches:
        weight = batch.column("n").to_numpy()
        for first, last, signs, places, sizes in read(batch, order):
            n, rows = weight[first:last], last - first
            row = np.repeat(np.arange(rows), sizes)
            if not scored:
                learned = n[row] > 0
                row, places = row[learned], [x[learned] for x in places]
            share = _shares(signs, shares)[places[-2]]
            by_share = np.argsort(share, kind="stable")
            cuts = np.searchsorted(share[by_share], np.arange(shares + 1))
            row, numbers = row[by_share], known.numbers(signs)
            places = [x[by_share] for x in places]
            packed = []
            for i in np.flatnonzero(np.diff(cuts)):
                at = [x[cuts[i]:cuts[i + 1]] for x in places]
                short = [numbers[x] for x in at]
                rare = np.concatenate([signs[x[s == len(known.signs)]] for x, s in zip(at, short)])
                planes = [(s >> shift).astype(np.uint8) for s in short for shift in (0, 8, 16)]
                counts = np.bincount(row[cuts[i]:cuts[i + 1]], minlength=rows).astype(np.uint32)
                packed.append((i, part, _PLACES, _pack(n if n.max() > 1 else n.astype(np.uint8), counts, planes, rare)))
            if scored:
                packed.append((part % shares, part, _ROWS, _pack(batch.column("id").slice(first, rows).to_pylist(), sizes, batch.column("asked").to_numpy(False)[first:last])))
            part += 1
            if packed:
                yield _message(packed)


def _rare_signs(batches: Iterator[pa.RecordBatch], read: Callable, order: int, known: Signs, shares: int) -> Iterator[pa.RecordBatch]:
    """Signs without a number and the shares where they are dishes."""
    for batch in batches:
        for _, _, signs, places, _ in read(batch, order):
            at = np.flatnonzero((known.numbers(signs) == len(known.signs))[places[-1]])
            found, share = signs[places[-1][at]], _shares(signs, shares)[places[-2][at]]
            one = np.unique(mix(found.view(np.uint64)) + share, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(found[one]), pa.array(share[one].astype(np.int32))], ["g0", "share"])


def _pack_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        share, *columns = (batch.column(name).to_numpy() for name in ("share", "g0", "n", "spell"))
        chance = batch.column("chance").flatten().to_numpy().reshape(len(share), -1)
        order = np.argsort(share, kind="stable")
        found, cuts = np.unique(share[order], return_index=True)
        if len(found):
            yield _message([(i, 0, _SIGNS, _pack(*(x[at] for x in (*columns, chance)))) for i, at in zip(found, np.split(order, cuts[1:]))])


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, where each stands, and which of them each value is."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[:len(values)]
    which = np.empty(len(values), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return ranked[new], order[new], which


class Order:
    """Dishes of all contexts of one length: their restaurant, the same dish one order up, and how often they occur."""

    def __init__(self, room: np.ndarray, up: np.ndarray, occurs: np.ndarray):
        self.room, self.up, self.occurs = room, up, occurs
        self.rooms = int(room[-1]) + 1 if len(room) else 0
        # A dish that occurs once has one customer and one table; only the others are drawn.
        self.live, once = np.flatnonzero(occurs > 1), occurs == 1
        self.single = np.bincount(room, once, self.rooms)
        # Restaurants without such dishes stay as they are.
        self.open, _, self.inside = _distinct(room[self.live])
        self.alone = self.single[self.open]
        self.place = np.zeros(len(room), np.int32)
        self.place[self.live] = np.arange(len(self.live))
        self.once = once


def _orders(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[Order], np.ndarray]:
    """Orders from one preceding sign upwards, and the dish of each place. The last column has the dishes' signs."""
    *context, dish = columns
    size = int(max((x.max(initial=0) for x in columns), default=0)) + 1
    room, span, rooms = np.zeros(len(dish), np.int64), 1, []
    for sign in context[::-1]:
        room, span = room * size + sign, span * size
        if span * size >= 1 << 63:
            values, _, room = _distinct(room)
            room, span = room.astype(np.int64), len(values)
        rooms.append(room)
    _, at, which = _distinct(room * size + dish)
    occurs, found = np.bincount(which, n, len(at)).astype(np.int64), []
    signs, rooms = dish[at], [x[at] for x in rooms]
    while rooms:
        own = rooms.pop()  # in order, as the dishes are
        room = np.cumsum(np.append(False, own[1:] != own[:-1])[:len(own)], dtype=np.int32)
        if not rooms:
            found.append(Order(room, signs, occurs))
            break
        _, at, up = _distinct(rooms[-1] * size + signs)
        found.append(Order(room, up, occurs))
        occurs, signs, rooms = np.bincount(up, occurs, len(at)).astype(np.int64), signs[at], [x[at] for x in rooms]
    return found[::-1], which


def _sample(orders: list[Order], above: np.ndarray, sweeps: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each dish of the last order, and the tables of each dish of the first, in one chain.

    ``above`` has the probability of each sign without context. The second half of twice ``sweeps`` sweeps counts.
    """
    last, tables = len(orders) - 1, [np.ones(len(x.live), np.int32) for x in orders]
    alone = [np.bincount(x.up, x.once, len(y.occurs))[y.live] for x, y in zip(orders[1:], orders)]
    parents = [y.place[x.up[x.live]] for x, y in zip(orders[1:], orders)]
    customers = [None] * last + [orders[last].occurs[orders[last].live]]
    own, share, passed = ([np.zeros(len(getattr(x, name))) for x in orders] for name in ("live", "open", "open"))
    inside = lambda k, values: orders[k].alone + np.bincount(orders[k].inside, values, len(orders[k].open))
    seated = [inside(k, x) for k, x in enumerate(tables)]
    for k in range(last - 1, -1, -1):
        customers[k] = (alone[k] + np.bincount(parents[k], tables[k + 1], len(tables[k]))).astype(np.int64)
    crowd = [inside(k, x) for k, x in enumerate(customers)]
    for sweep in range(2 * sweeps):
        pulls, chance = [], None
        for k, x in enumerate(orders):
            higher = chance[parents[k - 1]] if k else above[x.up[x.live]]
            pulls.append(DISCOUNT * np.maximum(higher, 1e-290))
            if k < last:
                total = 1 / (crowd[k] + STRENGTH)
                chance = (customers[k] - DISCOUNT * tables[k]) * total[x.inside] + ((STRENGTH + DISCOUNT * seated[k]) * total)[x.inside] * higher
        for k in range(last, -1, -1):
            x = orders[k]
            if k < last:
                customers[k] = (alone[k] + np.bincount(parents[k], tables[k + 1], len(tables[k]))).astype(np.int64)
                crowd[k] = inside(k, customers[k])
            # Given a gamma draw for each restaurant, its dishes are seated independently.
            tables[k] = seat(rng, customers[k], pulls[k] * rng.standard_gamma(STRENGTH / DISCOUNT + seated[k])[x.inside])
            seated[k] = inside(k, tables[k])
            if sweep >= sweeps:
                total = 1 / (crowd[k] + STRENGTH) / sweeps
                own[k] += (customers[k] - DISCOUNT * tables[k]) * total[x.inside]
                share[k] += total
                passed[k] += (STRENGTH + DISCOUNT * seated[k]) * total
    chance = above
    for k, x in enumerate(orders):
        shares = 1 / (x.single + STRENGTH)
        weight = (STRENGTH + DISCOUNT * x.single) * shares
        shares[x.open], weight[x.open] = share[k], passed[k]
        chance = weight[x.room] * chance[x.up] + (1 - DISCOUNT) * x.once * shares[x.room]
        chance[x.live] += own[k]
    top = orders[0].once.astype(np.int64)
    top[orders[0].live] = tables[0]
    return chance, top


def _visit(batches: Iterator[pa.RecordBatch], order: int, known: Signs, chains: int, sweeps: int, seed: int, places: int | None) -> Iterator[pa.RecordBatch]:
    """Seat one share. Yields ``g0`` and its tables in each chain or, given the denominator of the base, packed sums by row."""
    parts, rare, count = [], [], len(known.signs)
    columns, others = [[] for _ in range(order + 1)], [[] for _ in range(order + 1)]
    for batch in batches:
        for part, kind, data in zip(*(batch.column(name) for name in ("part", "kind", "data"))):
            part, kind, data = part.as_py(), kind.as_py(), data.as_py()
            if kind == _ROWS:
                yield _message([(part, kind, data)])
            elif kind == _SIGNS:
                rare.append(_unpack(data))
            else:
                weight, sizes, planes, without = _unpack(data)
                parts.append((part, weight, sizes))
                for column, other, (low, middle, high) in zip(columns, others, zip(*[iter(planes)] * 3)):
                    column.append(low | middle.astype(np.int32) << 8 | high.astype(np.int32) << 16)
                    other.append(without[:np.count_nonzero(column[-1] == count)])
                    without = without[len(other[-1]):]
    if not parts:
        return
    columns = [np.concatenate(x) for x in columns]
    signs, _, which = _distinct(np.concatenate([x for other in others for x in other]))
    for column in columns:
        at = np.flatnonzero(column == count)
        column[at] += which[:len(at)]
        which = which[len(at):]
    n, spell, chance = (np.concatenate([x, np.zeros((len(signs), *x.shape[1:]), x.dtype)]) for x in (known.n, known.spell, known.chance))
    if rare and len(signs):
        found, *values = map(np.concatenate, zip(*rare))
        at = np.minimum(np.searchsorted(signs, found), len(signs) - 1)
        here = signs[at] == found  # not those that only texts without lessons hold, before these are scored
        for target, value in zip((n, spell, chance), values):
            target[at[here] + count] = value[here]
    weight = np.concatenate([np.repeat(x[1], x[2]) for x in parts])
    orders, dish = _orders(columns, weight)
    total, tops = 0, []
    for chain in range(chains):
        rng = np.random.default_rng([seed, chain, int(TaskContext.get().partitionId())])
        found, top = _sample(orders, chance[:, chain].astype(float), sweeps, rng)
        total = total + found / chains
        tops.append(np.bincount(orders[0].up, top, len(n)).astype(np.int64))
    if places is None:
        at = np.flatnonzero(tops[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([known.signs, signs])[at]), *(pa.array(t[at]) for t in tops)],
                                         ["g0", *(f"t{i}" for i in range(chains))])
        return
    score, sign = np.log10(total)[dish] + spell[columns[-1]], columns[-1]
    base, seen, start = np.log10((n + 1) / places)[sign], n[sign] > 0, 0
    for part, _, sizes, *_ in parts:
        row, stop = np.repeat(np.arange(len(sizes)), sizes), start + int(sizes.sum())
        sums = [np.bincount(row, x[start:stop], len(sizes)) for x in (seen, base, score)]
        start = stop
        filled = sizes > 0
        data = _pack(filled, sums[0][filled].astype(np.uint32), sums[1][filled], sums[2][filled].astype(np.float32))
        yield _message([(part, _PLACES, data)])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each row over all shares, from packed sums sorted by part, the rows themselves first."""
    def whole():
        columns = [pa.array(ids, pa.int64()), *map(pa.array, (sizes.astype(np.int64), sums[0].astype(np.int64), sums[1], sums[2]))]
        return pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score"]).filter(pa.array(asked))

    ids = None
    for batch in batches:
        for kind, data in zip(batch.column("kind").to_pylist(), batch.column("data").to_pylist()):
            if kind == _ROWS:
                if ids is not None:
                    yield whole()
                ids, sizes, asked = _unpack(data)
                sums = np.zeros((3, len(ids)))
            else:
                filled, *values = _unpack(data)
                for target, value in zip(sums, values):
                    target[filled] += value
    if ids is not None:
        yield whole()


def _seat_signs(batches: Iterator[pa.RecordBatch], draws: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    """Seat dishes of the context without signs, whose gamma draws all tasks share: ``own`` customers less discounts, and ``seated`` tables."""
    sweeps, chains = draws.shape[0] // 2, draws.shape[1]
    for batch in batches:
        above, signs = batch.column("above").to_numpy(), batch.column("g0").to_numpy()
        rng = np.random.default_rng([seed, int(signs[0]) % 2**63 if len(signs) else 0])
        own, seated = np.zeros((len(above), chains)), np.zeros((len(above), chains))
        for chain in range(chains):
            customers = batch.column(f"t{chain}").to_numpy()
            for sweep in range(2 * sweeps):
                tables = seat(rng, customers, DISCOUNT * np.maximum(above, 1e-290) * draws[sweep, chain])
                if sweep >= sweeps:
                    seated[:, chain] += tables / sweeps
            own[:, chain] = customers - DISCOUNT * seated[:, chain]
        offsets = pa.array(np.arange(0, own.size + 1, chains, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("g0", "n", "above", "spell")),
                                          *(pa.ListArray.from_arrays(offsets, pa.array(x.ravel().astype(np.float32))) for x in (own, seated))],
                                         ["g0", "n", "above", "spell", "own", "seated"])


def _score(rows: DataFrame, read: Callable, order: int, signs: DataFrame, chains: int, sweeps: int, rounds: int) -> DataFrame:
    """``id, n_tokens, n_known, base_score, score`` of ``rows``, which have an ``id`` and teach ``n`` times what they hold.

    ``signs`` has ``g0``, its count ``n``, its probability ``above`` before any was seen, and ``spell``, a logarithm that is added to scores.
    """
    counts = sorted((-r.n, r["count"]) for r in signs.groupBy("n").count().collect())
    kept = np.cumsum([count for _, count in counts]) <= NUMBERED
    least = min((-n for (n, _), keep in zip(counts, kept) if keep), default=1 << 62)
    total, kinds = -sum(n * count for n, count in counts), sum(count for n, count in counts if n)
    shares = min(max(total // SHARE, 1) + 1, 65_535)
    customers = [f"t{i}" for i in range(chains)]
    # Before any share was seated, a sign that occurs n times is taken to have about n^d tables there.
    tables, crowd, homes = signs.select("g0", *(F.ceil(F.pow("n", F.lit(DISCOUNT))).cast("long").alias(t) for t in customers)), np.full(chains, kinds), None
    for turn in range(rounds):
        draws = np.random.default_rng(turn).gamma(STRENGTH / DISCOUNT + crowd, size=(2 * sweeps, chains))
        seated = stage(signs.select("g0", "n", "above", "spell").join(tables, "g0", "left").fillna(0, customers).repartition("g0").sortWithinPartitions("g0").mapInArrow(
            partial(_seat_signs, draws=draws, seed=turn), "g0 long, n long, above double, spell double, own array<float>, seated array<float>"), "signs")
        sums = seated.agg(*(F.coalesce(F.sum(F.get(x, F.lit(i)).cast("double")), F.lit(0)) for x in ("own", "seated") for i in range(chains))).first()
        own, crowd = np.array(sums, float).reshape(2, chains)
        guests = own + DISCOUNT * crowd + STRENGTH
        passed = (STRENGTH + DISCOUNT * crowd) / guests
        now = seated.select("g0", "n", "spell", F.array(*(
            (F.get("own", F.lit(i)) / F.lit(float(guests[i])) + F.lit(float(passed[i])) * F.col("above")).cast("float") for i in range(chains))).alias("chance"))
        top = now.filter(F.col("n") >= least).select("g0", "n", "spell", *(F.get("chance", F.lit(i)).alias(f"c{i}") for i in range(chains))).toArrow()
        g0, n, spell, *chance = (x.to_numpy() for x in top.columns)
        known, scored = Signs(g0, n, spell, np.stack(chance, 1)), turn == rounds - 1
        if homes is None:
            homes = stage(rows.mapInArrow(partial(_rare_signs, read=read, order=order, known=known, shares=shares), "g0 long, share int"), "homes")
        rare = stage(homes.join(now, "g0").mapInArrow(_pack_signs, _PACKED), "rare")
        dealt = rows.mapInArrow(partial(_deal, read=read, order=order, known=known, shares=shares, scored=scored), _PACKED).union(
            rare).repartitionById(shares, F.col("share"))
        discard(seated)
        if scored:
            discard(homes)
        visit = partial(_visit, order=order, known=known, chains=chains, sweeps=sweeps, seed=turn, places=total + kinds + 1 if scored else None)
        if not scored:
            tables = stage(dealt.mapInArrow(visit, "g0 long, " + ", ".join(f"{t} long" for t in customers)).groupBy("g0").agg(
                *(F.sum(t).alias(t) for t in customers)), "tables")
            discard(rare)
    return dealt.mapInArrow(visit, "part long, kind int, data binary").repartition("part").sortWithinPartitions("part", F.desc("kind")).mapInArrow(
        _add_up, "id long, n_tokens long, n_known long, base_score double, score double")


def predict(grams: DataFrame, order: int, chains: int = 4, sweeps: int = 8, rounds: int = 2) -> DataFrame:
    """``chance`` of the last sign of each of ``grams``, which have the columns of ``_keys`` and ``n`` customers.

    Before any was seen, each sign has the probability 1/256. Each round makes twice ``sweeps`` sweeps, the second half of which counts.
    """
    signs = grams.groupBy("g0").agg(F.sum("n").alias("n")).select("g0", "n", F.lit(1 / 256).alias("above"), F.lit(0.0).alias("spell"))
    rows = grams.select(F.xxhash64(*_keys(order)).alias("id"), F.lit(True).alias("asked"), "n", *_keys(order))
    scores = _score(rows, _read_grams, order, signs, chains, sweeps, rounds).select("id", F.pow(F.lit(10.0), "score").alias("chance"))
    return grams.withColumn("id", F.xxhash64(*_keys(order))).join(scores, "id").select(*_keys(order), "chance")


def score_texts(docs: DataFrame, training: DataFrame | Column, chains: int = 4, sweeps: int = 8, rounds: int = 2) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of ``docs``, learned from ``training``.

    ``training`` is a table of texts or the condition that some of ``docs`` meet; the latter reads them once only.
    ``score`` is the model's log10 probability of the text; per token it gives the
    perplexity. Words that ``training`` lacks count by their spelling. ``base_score`` is that of a word count model with
    one added to each count, where such words are one event. Tokens are the words and one end; ``n_known`` of them occur in
    ``training``. Null texts count as empty, which leaves the end. Repeated rows are
    scored one by one. Texts must be the same each time they are read.
    """
    if isinstance(training, Column):
        rows = docs.select(F.col("doc_id").alias("id"), "text", F.when(training, 1).otherwise(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    else:
        rows = docs.select(F.col("doc_id").alias("id"), "text", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")).union(
            training.select(F.lit(None).cast("long"), "text", F.lit(1).cast("long"), F.lit(False)))
    words = stage(rows.mapInArrow(_count_words, "g0 long, n long, spelling binary").groupBy("g0").agg(
        F.sum("n").alias("n"), F.first("spelling").alias("spelling")), "words")
    train_tokens, letters = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("n") > 0, F.length("spelling") + 1)), F.lit(0))).first()
    signs = docs.sparkSession.range(256).select(
        F.col("id").alias("g0"), F.lit(letters // 256 + 1).cast("long").alias("n"), F.lit(1 / 256).alias("above"), F.lit(0.0).alias("spell"))
    spelled = _score(words.select(F.col("g0").alias("id"), F.lit(True).alias("asked"), F.least("n", F.lit(1)).cast("long").alias("n"), F.col("spelling").alias("text")),
                     _read_letters, BYTES, signs, chains, sweeps, rounds).select(F.col("id").alias("g0"), F.col("score").alias("spell"))
    # The probability of an unseen word is a multiple of that of its spelling, which is added as a logarithm: it may be too small for a number.
    base = stage(words.join(spelled, "g0").select(
        "g0", "n", F.when(F.col("n") > 0, F.pow(F.lit(10.0), "spell")).otherwise(1.0).alias("above"),
        F.when(F.col("n") > 0, 0.0).otherwise(F.col("spell")).alias("spell")), "base")
    discard(words)
    return _score(rows, _read_words, WORDS, base, chains, sweeps, rounds).select(
        F.col("id").alias("doc_id"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: Column) -> Column:
    """Documents that the model never learns from: a seventh, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, ~held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
