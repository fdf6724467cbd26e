"""Number the changes of the document change log as it grows.

Consumers keep the last position they applied and resume after it, so a position
must never move.  A sync may arrive in several files and its rows in any order, so
the newest sync (a day of load times) stays open until a later one begins.  Then its
rows are ordered, numbered and appended to the stored feed.  Every micro-batch keeps
the position reached in a folder of its own and reads only that of the batch before:
a replayed batch repeats its numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from macrolens.operators.ordered import numbered
from macrolens.session import stable_dir
from macrolens.sources import sinks
from macrolens.sources.raw import LOAD_TIME, RAW_SCHEMAS
from macrolens.streaming.common import read_stream, run_to_completion, table_path

ORDER = [LOAD_TIME, "modified_at", "doc_id", "op", "payload"]
PROGRESS_SCHEMA = "position bigint, open_sync date, open_from bigint"


def _sync() -> Column:
    return F.to_date(LOAD_TIME)


def _arrived(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """The rows of micro-batches ``first`` to ``last``."""
    paths = [sinks.batch_path(f"{root}/arrived", i) for i in range(first, last + 1)]
    return spark.read.schema(RAW_SCHEMAS["project_documents"]).parquet(*paths)


def number_batch_into(root: str):
    """A foreachBatch function that appends the changes of completed syncs to the feed.

    Rows of a sync that was already numbered, should any come late, follow it.
    """
    def number(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.write_batch(batch, f"{root}/arrived", batch_id)
        new = _arrived(spark, root, batch_id, batch_id)
        before = (spark.read.schema(PROGRESS_SCHEMA).parquet(
            sinks.batch_path(f"{root}/progress", batch_id - 1)).first() if batch_id
            else Row(position=0, open_sync=None, open_from=0))
        newest = new.agg(F.max(_sync())).first()[0]
        open_sync, open_from = before["open_sync"], before["open_from"]
        complete = new
        if newest is not None and (open_sync is None or newest > open_sync):
            if open_sync is not None:
                complete = new.unionByName(_arrived(spark, root, open_from, batch_id - 1)
                                           .where(_sync() == F.lit(open_sync)))
            open_sync, open_from = newest, batch_id
        complete = complete.where(~_sync().eqNullSafe(F.lit(open_sync).cast("date")))
        sinks.write_batch(numbered(complete, ORDER, before["position"]), f"{root}/changes", batch_id)
        count = spark.read.parquet(sinks.batch_path(f"{root}/changes", batch_id)).count()
        sinks.write_batch(spark.createDataFrame(
            [(before["position"] + count, open_sync, open_from)], PROGRESS_SCHEMA),
            f"{root}/progress", batch_id)
    return number


def start_change_feed(spark: SparkSession, folder: str, root: str, checkpoint: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    """Start numbering the change log; returns the running query."""
    stream = read_stream(spark, folder, RAW_SCHEMAS["project_documents"], glob,
                         max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(number_batch_into(root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_changes(spark: SparkSession, root: str, include_open: bool = True) -> DataFrame:
    """The numbered changes with their payload.

    The open sync is numbered behind the stored feed as far as it has arrived.  Its
    positions are final once the sync is complete; a consumer that reads while files
    still arrive leaves it out.
    """
    stored = sinks.read_batches(spark, f"{root}/changes")
    if not include_open:
        return stored
    last = spark.read.parquet(f"{root}/progress").agg(
        F.max(F.struct("batch", "position", "open_sync", "open_from")).alias("p")).first()["p"]
    waiting = (_arrived(spark, root, last["open_from"], last["batch"])
               .where(_sync() == F.lit(last["open_sync"]).cast("date")))
    return stored.unionByName(numbered(waiting, ORDER, last["position"]))


def stream_number_document_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every change of the document change log, in load order.

    Later runs over the same folder resume from its checkpoint and read only new
    files: add input files, never replace one under its name.
    """
    work = stable_dir(spark, "stream-changes", source_dir)
    run_to_completion(start_change_feed(spark, table_path(source_dir, "project_documents"),
                                        f"{work}/out", f"{work}/checkpoint"))
    return read_changes(spark, f"{work}/out").select("position", "doc_id", "op", "modified_at", LOAD_TIME)
