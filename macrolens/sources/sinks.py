"""Publishing models: tables, views and versioned releases.

A plain Parquet overwrite is not atomic: a job stopped halfway leaves a
partial table.  Releases are therefore written to a new folder per run and
become visible only when a small pointer naming the run is written last.
A run that stops early leaves an unreferenced folder and the previous
release stays current.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.session import fresh_dir

POINTER = "pointers"
POINTER_SCHEMA = "number bigint, release string"


def materialize_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there; returns the re-read table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder that the cluster shares, and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_release_id() -> str:
    return uuid.uuid4().hex


def release_path(root: str, release: str, table: str) -> str:
    return f"{root.rstrip('/')}/release={release}/{table}"


def write_release_table(df: DataFrame, root: str, release: str, table: str) -> DataFrame:
    """Write one table of a release (invisible until the release is published)."""
    return materialize_table(df, release_path(root, release, table))


def _pointers(root: str) -> str:
    return f"{root.rstrip('/')}/{POINTER}"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def publish_release(spark: SparkSession, root: str, release: str) -> None:
    """Make ``release`` current by adding a pointer file with the next number.

    Nothing is deleted or overwritten: until the new file is complete, readers
    see the release before.
    """
    last = _last_pointer(spark, root)
    (spark.createDataFrame([(last[0] + 1 if last else 1, release)], POINTER_SCHEMA).coalesce(1)
     .write.mode("append").json(_pointers(root)))


def _last_pointer(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        pointers = spark.read.schema(POINTER_SCHEMA).option("mode", "FAILFAST").json(_pointers(root))
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    last = pointers.agg(F.max(F.struct("number", "release")).alias("last"),
                        F.count_if(F.col("number").isNull() | F.col("release").isNull())
                        .alias("broken")).first()
    if last["broken"] or last["last"] is None:
        raise ValueError(f"a release pointer under {root} cannot be read")
    return tuple(last["last"])


def current_release(spark: SparkSession, root: str) -> str | None:
    """The release published last, or None if nothing was ever published.

    A pointer that is there but cannot be read is an error, never a first run.
    """
    last = _last_pointer(spark, root)
    return last[1] if last else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the current release."""
    release = current_release(spark, root)
    if release is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(release_path(root, release, table))


def merge_published(spark: SparkSession, root: str, table: str,
                    merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Publish ``merge(stored)`` as the new state of a stored table.

    ``stored`` is None on the first run.  Readers see the old state until the new
    one is complete.
    """
    stored = read_published(spark, root, table) if current_release(spark, root) else None
    release = new_release_id()
    merged = write_release_table(merge(stored), root, release, table)
    publish_release(spark, root, release)
    return merged


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing any
    earlier attempt of the same batch, so a replayed batch never duplicates."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All micro-batch folders of a table written with :func:`write_batch`."""
    return spark.read.parquet(root).drop("batch")
