"""Nearest vectors by inner product, found with a forest of random-projection trees.

Each tree halves the vectors again and again by a hyperplane between two random
ones. The hyperplanes are fitted on a bounded sample; every vector is then filed
in one leaf of each tree. A query keeps one priority queue over all trees, ordered
by its smallest distance to a hyperplane it would have to cross, and takes the
best leaves. What these hold is ranked exactly.

Equal vectors are filed once, under the smallest ids they have, so copies cannot
crowd a leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.llm.storage import spread, stage

#: Vectors that one task ranks at a time; larger leaves are dealt out.
LEAF_ROWS = 4096


class Forest:
    """Complete binary trees; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int):
        rng = np.random.default_rng(11)
        self.depth = depth
        self.normals = np.zeros((trees, (1 << depth) - 1, sample.shape[1]), np.float32)
        self.levels = np.zeros((trees, (1 << depth) - 1), np.float32)
        for tree in range(trees):
            parts = [np.arange(len(sample))]
            for node in range((1 << depth) - 1):
                rows = parts[node]
                a, b = sample[rng.choice(rows, 2)] if len(rows) else rng.normal(size=(2, sample.shape[1]))
                normal = a - b if (a != b).any() else rng.normal(size=sample.shape[1])
                normal = normal / np.linalg.norm(normal)
                sides = sample[rows] @ normal
                level = np.median(sides) if len(rows) else 0.0
                self.normals[tree, node], self.levels[tree, node] = normal, level
                parts += [rows[sides <= level], rows[sides > level]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, numbered across all trees."""
        out = []
        for tree, (normals, levels) in enumerate(zip(self.normals, self.levels)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[node]) > levels[node])
            out.append(node - len(levels) + (tree << self.depth))
        return np.stack(out, axis=1)

    def best_leaves(self, vector: np.ndarray, count: int) -> list[int]:
        """The ``count`` most promising leaves over all trees."""
        sides = self.normals @ vector - self.levels
        queue, found, inner = [(-math.inf, tree, 0) for tree in range(len(sides))], [], sides.shape[1]
        while queue and len(found) < count:
            away, tree, node = heapq.heappop(queue)
            while node < inner:
                side = float(sides[tree, node])
                near = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (max(away, abs(side)), tree, 4 * node + 3 - near))
                node = near
            found.append(node - inner + (tree << self.depth))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _file(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = forest.leaves(_matrix(batch.column("embedding")))
        row = np.repeat(np.arange(batch.num_rows), leaves.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), *(x.take(pa.array(row)) for x in batch.columns)],
                                         ["leaf", *batch.schema.names])


def _ask(batches: Iterator[pa.RecordBatch], forest: Forest, count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = [forest.best_leaves(x, count) for x in _matrix(batch.column("embedding"))]
        row = np.repeat(np.arange(batch.num_rows), [len(x) for x in leaves])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves)), *(x.take(pa.array(row)) for x in batch.columns)],
                                         ["leaf", *batch.schema.names])


def _rank(filed: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best filed vectors of one leaf for each query that visits it."""
    if filed.empty or asked.empty:
        return pd.DataFrame({"query": [], "node": [], "score": []}).astype({"query": "int64", "node": "int64"})
    nodes, order = np.unique(filed["node"].to_numpy(), return_index=True)
    vectors = np.stack(filed["embedding"].to_numpy()[order]).astype(float)
    parts = []
    for first in range(0, len(asked), 512):
        part = asked.iloc[first:first + 512]
        scores = np.stack(part["embedding"].to_numpy()).astype(float) @ vectors.T
        best = np.argpartition(-scores, min(k, len(nodes)) - 1, axis=1)[:, :k]
        parts.append(pd.DataFrame({"query": np.repeat(part["node"].to_numpy(), best.shape[1]), "node": nodes[best].ravel(),
                                   "score": np.take_along_axis(scores, best, axis=1).ravel()}))
    return pd.concat(parts)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, depth: int = 6,
            visits: int = 72, sample_rows: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best vectors for each of ``queries(vec_id)``.

    ``vectors`` has ``vec_id, embedding``. A query is one of the vectors and never
    its own answer; ties go to the smaller id. Vectors that are null, all zero, of
    another length than most, or hold null or non-finite values take no part.
    ``sample_rows`` vectors fit trees of ``2 ** depth`` leaves, of which a query
    searches ``visits`` in all; evenly spread vectors need many, clustered ones few.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    sound = vectors.filter(finite).select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    size = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    names = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], names)
    sound = sound.filter(F.size("embedding") == size["size"]).dropDuplicates(["vec_id"])
    # Of equal vectors, k + 1 ids are enough for any answer; the first one stands for all.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stage(sound.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("node", F.col("ids")[0]), "vectors")
    sample = distinct.select("node", "embedding").orderBy(F.xxhash64("node")).limit(sample_rows).toArrow()
    depth = min(depth, int(math.log2(max(sample.num_rows / 64, 1))))
    parts = math.ceil(distinct.count() / 2**depth / LEAF_ROWS)
    forest = Forest(np.concatenate([_matrix(x.column("embedding")) for x in sample.to_batches()]), trees, depth)

    asking = stage(sound.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
                   .join(distinct.select("embedding", "node"), "embedding").select("vec_id", "node"), "queries")
    points = distinct.select("node", "embedding")
    columns = "leaf long, node long, embedding array<float>"
    filed = (points.mapInArrow(partial(_file, forest=forest), columns)
             .withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int")))
    asked = spread(points.join(asking.select("node").distinct(), "node", "left_semi")).mapInArrow(
        partial(_ask, forest=forest, count=visits), columns).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = filed.groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInPandas(
        lambda a, b: _rank(a, b, k + 1), "query long, node long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    answers = (found.groupBy("query", "node").agg(F.max("score").alias("score"))
               .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
               .join(distinct.select("node", "ids"), "node")
               .select("query", "score", F.explode("ids").alias("vec_id")))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = answers.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    # Without the query itself, places after it move up by one.
    lists = answers.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    return (asking.withColumnRenamed("vec_id", "query_id").join(lists, asking["node"] == lists["query"])
            .select("query_id", F.posexplode(F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)).alias("rank", "of"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "of.vec_id", "of.score"))


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
