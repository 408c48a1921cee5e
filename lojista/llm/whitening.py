"""Whitening of embeddings with distributed block matrices.

The distinct vectors are centred, numbered without gaps and cut into the blocks of a Spark
MLlib ``BlockMatrix``. Its transpose times itself is the scatter matrix, which only has as many rows as a
vector has entries, so the driver takes its eigenvectors. A second block product with
the whitening matrix projects all vectors.

Entries count in steps of ``1 / scale``, as whole numbers. Sums and distances are therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.llm.storage import stage

#: Rows of a block; blocks are as wide as the vectors.
BLOCK_ROWS = 1024
#: Blocks that one task multiplies when the covariance is added up.
TASK_BLOCKS = 64


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the vectors of each batch."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_pydict({"total": [x.sum(axis=0)]})


def _number(distinct: DataFrame) -> DataFrame:
    """The vectors with an ``index`` that counts from 0 without gaps."""
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(distinct.withColumn("part", F.pmod(F.xxhash64("x"), F.lit(parts))).withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy("x"))), "distinct")
    sizes = placed.groupBy("part").count()  # one row for each part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return stage(placed.join(firsts, "part").select((F.col("first") + F.col("place") - 1).alias("index"), "x"), "numbered")


def _product(left: BlockMatrix, right: BlockMatrix, parts: int = 1) -> BlockMatrix:
    """``left`` times ``right``. ``parts`` tasks share the work on each block of the result."""
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def _covariance(rows: BlockMatrix, n: int) -> np.ndarray:
    """Covariance of centred rows."""
    return _product(rows.transpose(), rows, -(-n // (BLOCK_ROWS * TASK_BLOCKS))).toLocalMatrix().toArray() / n


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of ``vectors(vec_id, embedding)``.

    Entries are rounded down to steps of ``1 / scale``; the mean and the covariance are those of the ``n``
    distinct vectors that result. ``whitened`` is a vector's place along a component, in standard deviations;
    components are numbered from 1 by falling variance. ``explained`` is the component's share of all
    variance. ``deviation`` is the squared distance from the mean in steps, times ``n`` squared, or null where that
    exceeds 64 bits. ``identity_error`` is the largest difference between the covariance of the results and the identity matrix.

    Vectors that are null, empty, or hold a null or non-finite entry take no part, nor do those
    whose length is not the commonest one (of equally common ones, the greatest). Directions without variance are no components. Repeated
    rows are returned one by one but count once.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = stage(vectors.filter(F.size("embedding") > 0).filter(finite).select("vec_id", steps.alias("x")), "vectors")
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return empty
    width = length["length"]
    numbered = _number(rows.filter(F.size("x") == width).select("x").distinct())
    n = numbered.count()
    total = [r["total"] for r in numbered.select("x").mapInArrow(_sums, "total array<long>").select(F.posexplode("total").alias("entry", "total"))
             .groupBy("entry").agg(F.sum("total").alias("total")).orderBy("entry").collect()]

    centred = numbered.select("index", array_to_vector(F.zip_with("x", F.array(*[F.lit(s / n) for s in total]), lambda c, mean: c - mean)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, width)
    variances, directions = np.linalg.eigh(_covariance(matrix, n))
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > variances.max() * width * np.finfo(float).eps]
    if not order:
        return empty
    weights = directions[:, order] / np.sqrt(variances[order])
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*weights.shape, weights.ravel(order="F")))], 1), width, len(order))
    projected = _product(matrix, whitening)
    error = float(np.abs(_covariance(projected, n) - np.eye(len(order))).max())

    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in total]), lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(n)), s))
    found = (callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
             .select("index", vector_to_array("vector").alias("places"))
             .join(numbered, "index")
             .select("x", "places", F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d))).alias("deviation")))
    shares = F.array(*[F.lit(float(variances[i] / variances.sum())) for i in order])
    return (rows.join(stage(found, "whitened"), "x").select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def run_whiten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
