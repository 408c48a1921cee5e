"""Tables kept as numbered versions that an append-only log names.

Without a transactional table format, an update never touches the files a reader may
use: each commit writes a folder of its own and then appends one line to the log. A reader
takes the newest line, so it sees the old or the new version, never a half-written one, and
a job that stops between any two writes leaves the old version as it was. Its next run writes the
unfinished version again. One writer per table is assumed.

Updates by key split a table by the hash of the key. A batch writes its own rows only, so
its cost doesn't grow with the table. The log says in which version each bucket was written
whole and which later ones hold rows for it; a reader takes the newest row of each key. A
bucket with many such versions is written whole again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lojista.operators.versions import collapse_versions

_BUCKET = "key_bucket"
_LOG_SCHEMA = "version bigint, batch string, buckets int, parts map<string, bigint>, later map<string, array<bigint>>, key array<string>"
#: Versions with later rows that a bucket may have before it is written whole.
_MOST_LATER = 40


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _newest(self) -> Row | None:
        """The log's line for the current version."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.path}/_log").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _publish(self, version: int, batch: str | None, buckets: int = 0, parts: dict[str, int] | None = None,
                 later: dict[str, list[int]] | None = None, key: Sequence[str] = ()) -> int:
        """Make a version current. Spark shows an appended file only once it is complete."""
        line = self.spark.createDataFrame([(version, batch, buckets, parts or {}, later or {}, list(key))], _LOG_SCHEMA)
        line.coalesce(1).write.mode("append").json(f"{self.path}/_log")
        return version

    def version(self) -> int | None:
        row = self._newest()
        return None if row is None else row.version

    def last_batch(self) -> str | None:
        """Key of the batch the current version applied, if it recorded one."""
        row = self._newest()
        return None if row is None else row.batch

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _read_parts(self, parts: dict[str, int], later: dict[str, list[int]], key: Sequence[str]) -> DataFrame:
        """The newest row of each key in some buckets."""
        def read(buckets: list[str]) -> DataFrame:
            return self.spark.read.parquet(*[f"{self.version_path(version)}/{_BUCKET}={bucket}"
                                             for bucket in sorted(buckets) for version in [parts[bucket], *later.get(bucket, [])]])

        whole, layered = ([b for b in parts if bool(later.get(b)) == more] for more in (False, True))
        if not layered:
            return read(whole)
        rows = read(layered)
        version = F.regexp_extract("_metadata.file_path", rf"/v(\d+)/{_BUCKET}=[^/]*/[^/]*$", 1).cast("long")
        newest = (rows.select("*", version.alias("_version")).withColumn("_newest", F.max("_version").over(Window.partitionBy(*key)))
                  .filter("_version = _newest").select(rows.columns))
        return newest.unionByName(read(whole)) if whole else newest

    def read(self) -> DataFrame | None:
        row = self._newest()
        if row is None:
            return None
        return self._read_parts(row.parts, row.later or {}, row.key) if row.parts else self.spark.read.parquet(self.version_path(row.version))

    def commit(self, df: DataFrame, partition_by: Sequence[str] | None = None,
               batch: str | None = None) -> int:
        """Write ``df`` as the whole next version.

        ``batch`` names the input batch this version applies; writers that
        apply batches in a fixed order compare it with :meth:`last_batch` to
        skip work a failed or repeated run already committed.
        """
        v = (self.version() or 0) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(v))
        return self._publish(v, batch)

    def replace_rows(self, rows: DataFrame, key: Sequence[str], batch: str | None = None, buckets: int = 64) -> int:
        """Write the next version, in which ``rows`` (unique on ``key``) replace those with the same key.

        Only ``rows`` are written, and whole those buckets that many versions have added rows to. ``buckets`` counts
        when the table is first written by key; one bucket should fit into a task.
        """
        newest = self._newest()
        v, parts, later = (newest.version if newest else 0) + 1, dict(newest.parts) if newest else {}, dict(newest.later or {}) if newest else {}
        buckets = newest.buckets if parts else buckets
        if rows.isEmpty():
            return self._publish(v, batch, buckets, parts, later, key) if parts else self.commit(self.read() if newest else rows, batch=batch)
        number = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
        full = {bucket: version for bucket, version in parts.items() if len(later.get(bucket, [])) >= _MOST_LATER}
        if newest is not None:
            # Without a bucket to write whole, one is opened for the columns only.
            current = self._read_parts(full or dict([*parts.items()][:1]), later if full else {}, key) if parts else self.read()
            rows = rows.select(*[F.col(field.name).cast(field.dataType) for field in current.schema])
            if full or not parts:
                rows = current.join(rows.select(*key), list(key), "left_anti").select(rows.columns).unionByName(rows)
        path = self.version_path(v)
        rows.withColumn(_BUCKET, number).repartition(_BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(path)
        for (bucket,) in self.spark.read.parquet(path).select(F.col(_BUCKET).cast("string")).distinct().collect():
            if bucket in parts and bucket not in full:
                later[bucket] = [*later.get(bucket, []), v]
            else:
                parts[bucket] = v
                later.pop(bucket, None)
        return self._publish(v, batch, buckets, parts, later, key)


def upsert(table: VersionedTable, updates: DataFrame, key: Sequence[str], collapse: bool = True,
           batch: str | None = None) -> int:
    """Replace rows whose key is in ``updates``, add new keys, keep the rest.

    Updates are first reduced to one row per key (per-column maximum) so the
    result is unique on the key; the table is created on first use.
    """
    return table.replace_rows(collapse_versions(updates, list(key)) if collapse else updates, key, batch)


def append_snapshot(table: VersionedTable, snapshot: DataFrame, key: Sequence[str], taken_at: str) -> int:
    """Add the state of a source at ``taken_at`` (an ISO timestamp) to its history.

    The history has a row for each state of a key, valid from ``valid_from`` to before ``valid_to``, so an
    unchanged row is stored once however many snapshots hold it. Snapshots come in order of time; one
    that is not newer than the last is skipped, so a job may run again. ``snapshot`` is unique on ``key``.
    """
    done = table.last_batch()
    if done is not None and taken_at <= done:
        return table.version()
    at, columns = F.lit(taken_at).cast("timestamp_ntz"), snapshot.columns
    new = snapshot.withColumn("valid_from", at).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    history = table.read()
    if history is not None:
        valid = history.filter("valid_to is null")
        state = F.struct(*columns)
        known, seen = valid.select(state.alias("_known")), snapshot.select(state.alias("_seen"))
        ended = valid.join(seen, state.eqNullSafe(F.col("_seen")), "left_anti").withColumn("valid_to", at)
        new = new.join(known, state.eqNullSafe(F.col("_known")), "left_anti").unionByName(ended)
    return table.replace_rows(new, [*key, "valid_from"], taken_at)


def snapshot_at(table: VersionedTable, moment: str) -> DataFrame:
    """The source as the last snapshot up to ``moment`` had it."""
    at = F.lit(moment).cast("timestamp_ntz")
    return table.read().filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
