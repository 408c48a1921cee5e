"""Session settings and shared storage locations.

Jobs never pick machine-local folders on their own: checkpoints go to the
folder the cluster names in ``spark.checkpoint.dir`` and job outputs to
``spark.lojista.output.dir`` (falling back to the session's warehouse).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.lojista.output.dir"

# Settings every job relies on: UTC wall clock, adaptive execution (coalescing
# small shuffle partitions and splitting skewed join partitions at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


# Sizing for large inputs (terabytes over hundreds of executors): larger
# scan splits, a high initial shuffle width that adaptive execution coalesces
# down to ~256 MB partitions, and run-time broadcasts only of join sides
# measured below 64 MB after their shuffle stage.
LARGE_INPUT_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def build_session(app: str = "lojista", master: str | None = None,
                  conf: dict[str, str] | None = None, large_input: bool = False) -> SparkSession:
    """Create or reuse a session with the recommended settings (plus the
    large-input sizing when ``large_input``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if large_input:
        settings.update(LARGE_INPUT_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables."""
    configured = _conf(spark, OUTPUT_DIR_KEY)
    if configured:
        return configured.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/lojista"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def source_tag(root: str) -> str:
    """Folder name for outputs made from one table folder, so that different sources never share a table."""
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    The cluster's ``spark.checkpoint.dir`` wins. Without it, a folder under the
    job output root (a shared location) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or output_path(spark, "_checkpoints", uuid.uuid4().hex)
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
