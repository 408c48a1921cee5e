"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lojista.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Folders of staged tables that this process wrote and has not discarded.
_staged: set[str] = set()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only and nothing is computed twice. The shuffle
    files behind the table are given up: Spark deletes them once its driver has collected
    the plans that refer to them, which would otherwise take until its memory is full.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _staged.add(path)
    gc.collect()
    df.sparkSession._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete a table of :func:`stage` that nothing will read again."""
    spark = df.sparkSession
    for path in [path for path in _staged if any(f"/{path.rsplit('/', 1)[1]}/" in file for file in df.inputFiles()[:1])]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _staged.remove(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly before a step whose work outweighs its bytes.

    Adaptive execution merges small shuffle partitions by their bytes; a
    repartition to a stated number is left as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Hand a few MB at a time from files to Python, for jobs within the block over tables whose rows are large.

    Spark sizes its batches by rows first, so large rows would fill an executor's memory.
    """
    short = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.parquet.columnarReaderBatchSize": "64"}
    before = {key: spark.conf.get(key) for key in short}
    try:
        for key, value in short.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
