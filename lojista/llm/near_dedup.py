"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are linked when the Jaccard similarity of their word shingles
reaches a threshold; linked documents form components.

1. Documents with the same shingle set collapse into a class, so thousands of
   exact copies cost one row from here on.
2. A MinHash signature per class is cut into bands; classes that agree on a
   whole band share a bucket and become candidates. The number of bands follows
   from the threshold and the accepted probability of missing a link.
3. Within a bucket, signatures are compared a batch of hashes at a time. After
   each batch a pair is dropped when the posterior probability (uniform prior)
   that its similarity reaches the threshold falls below the miss probability.
4. The survivors are verified exactly on their full shingle sets.

Large buckets are cut into blocks, and each two blocks are compared in a task of
their own, with matrix products for the exact set sizes. A comparison returns a
star over each connected group instead of its pairs, so the links grow with the
documents and still connect all that the full list of pairs would connect.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.llm.storage import spread, stage
from lojista.llm.words import SPACED, mix, runs, slices, text_words
from lojista.operators.graph import connected_components

BAND_ROWS = 5
COMPARE_STEP = 40
BLOCK_SIZE = 256


def band_count(threshold: float, miss: float, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at the threshold shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-threshold**rows))


def least_matches(threshold: float, miss: float, hashes: int) -> np.ndarray:
    """For each number of compared hashes, the fewest matches that keep a pair.

    With a uniform prior, P(similarity >= t | m of n match) is the chance of at
    most m successes in n + 1 trials of probability t.
    """
    least = np.zeros(hashes + 1, np.int64)
    for n in range(1, hashes + 1):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    for _, words, bounds in text_words(column, SPACED):
        shingles = runs(words, width)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            elif b > a:
                yield runs(words[a:b], int(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch], width: int, bands: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and fingerprint of its shingle set, band keys and one byte of each MinHash."""
    hashes = bands * BAND_ROWS
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, hashes, dtype=np.uint32)
    keys = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salt = mix(np.arange(bands, dtype=np.uint64) + np.uint64(99))
    for batch in (part for whole in batches for part in slices(whole)):
        n = batch.num_rows
        sizes, low, high = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        mins = np.zeros((n, hashes), np.uint32)
        for row, shingles in enumerate(shingle_sets(batch.column("text"), width)):
            sizes[row] = len(shingles)
            if len(shingles):
                low[row], high[row] = shingles.sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for first in range(0, len(short), 4096):
                    part = short[first:first + 4096]
                    values = part[None, :] * factors[:, None] + shifts[:, None]
                    values ^= values >> np.uint32(15)
                    values *= np.uint32(0x2C1B3C6D)
                    least = values.min(axis=1)
                    mins[row] = least if first == 0 else np.minimum(mins[row], least)
        grouped = mins.reshape(n, bands, BAND_ROWS).astype(np.uint64)
        band_keys = mix((grouped * keys).sum(axis=2, dtype=np.uint64) + salt).view(np.int64)
        offsets = np.arange(n + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets * bands), pa.array(band_keys.ravel())),
            pa.array([x.tobytes() for x in (mins >> np.uint32(24)).astype(np.uint8)], pa.binary()),
        ], ["doc_id", "n_shingles", "low", "high", "bands", "signature"])


def _pack_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [x.tobytes() for x in shingle_sets(batch.column("text"), width)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("signature"), pa.array(packed, pa.binary())],
                                         ["node", "signature", "shingles"])


def _common(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Shingles that each of the first ``split`` sets shares with each of the others, by matrix products."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((split, len(sets) - split), np.float32)
    for first in range(0, int(column[-1]) + 1, 8192):
        part = slice(*np.searchsorted(column, [first, first + 8192]))
        present = np.zeros((len(sets), 8192), np.float32)
        present[owner[part], column[part] - first] = 1
        total += present[:split] @ present[split:].T
    return total.astype(np.int64)


def _linked(batches: Iterator[pa.RecordBatch], percent: int, least: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links between two blocks: a star over each group that verified pairs connect."""
    hashes = len(least) - 1
    for batch in batches:
        links: list[tuple[int, int]] = []
        for number in range(batch.num_rows):  # one at a time, as blocks are large
            left, right = (batch.column(side)[number].as_py() for side in ("left", "right"))
            right = right or left  # a block is compared with itself, too
            a, b = (np.frombuffer(b"".join(x["signature"] for x in side), np.uint8).reshape(len(side), hashes)
                    for side in (left, right))
            x, y = np.nonzero(np.array([i["node"] for i in left])[:, None] != np.array([i["node"] for i in right]))
            matches = np.zeros(len(x), np.int64)
            for first in range(0, hashes, COMPARE_STEP):
                last = min(hashes, first + COMPARE_STEP)
                matches += (a[x, first:last] == b[y, first:last]).sum(axis=1)
                keep = matches >= least[last]
                x, y, matches = x[keep], y[keep], matches[keep]
            if not len(x):
                continue
            rows, x = np.unique(x, return_inverse=True)
            columns, y = np.unique(y, return_inverse=True)
            members = [left[i] for i in rows] + [right[i] for i in columns]
            sets = [np.frombuffer(i["shingles"], np.uint64) for i in members]
            sizes = np.array([len(i) for i in sets])
            both = _common(sets, len(rows))[x, y]
            true = 100 * both >= percent * (sizes[x] + sizes[len(rows) + y] - both)
            near = np.zeros((len(sets), len(sets)), bool)
            near[x[true], len(rows) + y[true]] = near[len(rows) + y[true], x[true]] = True
            waiting = near.any(axis=1)
            while waiting.any():
                head = int(waiting.argmax())
                reached, edge = np.zeros(len(sets), bool), [head]
                reached[head] = True
                while len(edge):
                    beyond = near[edge].any(axis=0) & ~reached
                    reached |= beyond
                    edge = np.flatnonzero(beyond)
                waiting &= ~reached
                group = sorted({members[i]["node"] for i in np.flatnonzero(reached)})
                links += [(group[0], node) for node in group[1:]]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["src", "dst"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are lower-cased (A-Z) and split at white space; ``width`` words make a
    shingle. Documents link at ``percent`` similarity; ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks that document. A
    text of fewer words is one shingle; a null or blank text has none and links
    with nothing. ``miss`` bounds the chance to miss a link at each filter.
    Repeated doc_ids stay separate rows of one component.
    """
    threshold = percent / 100
    bands = band_count(threshold, miss)
    hashes = bands * BAND_ROWS
    docs = docs.select("doc_id", "text")
    signed = stage(docs.mapInArrow(
        partial(_signatures, width=width, bands=bands),
        "doc_id long, n_shingles long, low long, high long, bands array<long>, signature binary"), "signatures")
    key = ["n_shingles", "low", "high"]
    classes = stage(signed.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node")), "classes")

    # Buckets with two classes or more; of several with the same members one is enough.
    buckets = (signed.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
               .select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket")).distinct())
    shared = (buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
              .filter("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket")))
    memberships = stage(buckets.join(shared.select("bucket", "size"), "bucket"), "buckets")

    nodes = memberships.select("node").distinct()
    candidates = (signed.select(F.col("doc_id").alias("node"), "signature").join(nodes, "node", "left_semi")
                  .dropDuplicates(["node"]))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(candidates, "node").dropDuplicates(["node"])
    sets = stage(texts.mapInArrow(partial(_pack_sets, width=width), "node long, signature binary, shingles binary"), "sets")

    blocks = (memberships.withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_SIZE)))
              .join(sets, "node").groupBy("bucket", "block")
              .agg(F.collect_list(F.struct("node", "signature", "shingles")).alias("members")))
    blocks = stage(blocks, "blocks")
    pairs = (blocks.select("bucket", F.col("block").alias("i"), F.col("members").alias("left"))
             .join(blocks.select("bucket", F.col("block").alias("j"), F.col("members").alias("right")), "bucket")
             .filter("i <= j").select("left", F.when(F.col("i") < F.col("j"), F.col("right")).alias("right")))
    links = stage(spread(pairs).mapInArrow(partial(_linked, percent=percent, least=least_matches(threshold, miss, hashes)),
                                           "src long, dst long").distinct(), "links")
    # Blocks of one bucket have their own first members. With each document's links moved to the
    # smallest of them, few links are left to follow.
    least = links.groupBy("dst").agg(F.min("src").alias("least"))
    links = stage(links.join(least, "dst").filter("src <> least").select(F.col("least").alias("src"), F.col("src").alias("dst"))
                  .union(least.select("least", "dst")).distinct(), "stars")
    found = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")).distinct(), links)

    groups = (classes.join(found, "node", "left")
              .select(*key, F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", *key).join(groups, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 85 percent."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=3, percent=85)
