"""Session settings and the shared scratch folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for timestamp_ntz arithmetic,
# ANSI casts (a bad strict cast raises), and adaptive execution so shuffle
# partition counts and skewed joins are re-planned from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}
# A JSON object that repeats a field name is valid; its last value counts.
REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"
DEFAULT_CONF[REPEATED_FIELDS] = "true"


def build_session(master: str | None = None, app_name: str = "macrolens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, total_cores: int,
               partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition settings for a job reading ``input_bytes`` on ``total_cores``.

    Scan splits and shuffle partitions target ``partition_bytes`` each (so a
    task's data fits in executor memory with room to sort), with at least two
    tasks per core; adaptive execution then merges small shuffle partitions
    and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    size = str(partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the directory set on the
    SparkContext).  Jobs keep streaming checkpoints, published tables of
    ad-hoc runs and lineage cuts below it, so it must be a folder every
    executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def stable_dir(spark: SparkSession, label: str, source: str) -> str:
    """The same folder below the scratch root for every run over ``source``."""
    return f"{scratch_root(spark)}/{label}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the scratch root for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
