"""Readers of exported and published files.

* CSV exports: headered, double-quote escaped, fields trimmed, blank lines
  skipped and short rows padded with NULLs; a missing optional export is an
  empty typed table;
* published snapshots: JSON documents, bare or wrapped in a script
  assignment (``window.DATA = {...};``), never evaluated — the wrapper is
  stripped with a regular expression and the text parsed with a schema;
* per-tenant datasets: one dataset folder per tenant under a root, read in
  a single scan with the tenant taken from the folder name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A leading "name =" assignment (optionally var/let/const) and a trailing ";".
SCRIPT_PREFIX = r"^\s*(?:(?:var|let|const)\s+)?[A-Za-z_$][\w$.]*\s*=\s*"
SCRIPT_SUFFIX = r";?\s*$"

# ISO timestamps with an optional fraction of up to six digits.
CSV_TIMESTAMP_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _schema(schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = False,
                    optional: bool = False) -> DataFrame:
    """A headered CSV export under ``schema``. ``multiline`` allows newlines
    inside quoted fields. A missing path raises unless ``optional``."""
    struct = _schema(schema)
    try:
        return (spark.read.schema(struct)
                .option("header", True).option("escape", '"').option("multiLine", multiline)
                .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
                .option("timestampFormat", CSV_TIMESTAMP_READ + "[XXX]")
                .option("timestampNTZFormat", CSV_TIMESTAMP_READ)
                .option("mode", "PERMISSIVE").csv(path))
    except AnalysisException:
        if optional:
            return spark.createDataFrame([], struct)
        raise


def read_published(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One row per published file: its path and the parsed document."""
    docs = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    body = F.regexp_replace(F.regexp_replace("value", SCRIPT_PREFIX, ""), SCRIPT_SUFFIX, "")
    return docs.select("file_path", F.from_json(body, _schema(schema)).alias("document"))


def read_tenant_datasets(spark: SparkSession, root: str, dataset: str, exclude: Iterable[str] = (),
                         loaded: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of ``<root>/<tenant>/<dataset>`` for every tenant folder, in one
    scan, with a ``tenant`` column from the folder name. Excluded tenants
    and tenants listed in ``loaded`` (a frame with a ``tenant`` column) are
    skipped; files that cannot be read are ignored, not fatal."""
    df = (spark.read.format(fmt).option("ignoreCorruptFiles", True)
          .load(f"{root.rstrip('/')}/*/{dataset}"))
    tenant = F.regexp_extract(F.col("_metadata.file_path"), rf"/([^/]+)/{dataset}/", 1)
    out = df.withColumn("tenant", tenant)
    excluded = list(exclude)
    if excluded:
        out = out.filter(~F.col("tenant").isin(*excluded))
    if loaded is not None:
        out = out.join(loaded.select("tenant").distinct(), "tenant", "left_anti")
    return out
