"""Read the platform's tables from a folder of Parquet datasets or from a catalog schema.

Reports name their source by its root: a folder, or ``catalog:`` and the name of a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojista.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


CATALOG = "catalog:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under its declared schema; columns are pruned and filters
    pushed to the Parquet scan by the optimizer. Catalog tables keep the schema and buckets they were saved with."""
    if root.startswith(CATALOG):
        return spark.table(f"{root.removeprefix(CATALOG)}.{name}")
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).shop_orders`` is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose ``name`` table is ``df`` (a staged or filtered
        version of it); the other tables are shared."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, name: df}
        return other


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table read as a stream of Parquet files under its declared schema.

    A table stored as a folder is streamed as it is; new files that land in
    it become new micro-batches. A table stored as one file is streamed from
    its parent folder restricted to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root.rstrip("/"))
