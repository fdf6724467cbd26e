"""Land indicator export lines arriving as a stream.

Parsing is row-local, so the stream needs no state.  Each micro-batch's
landed rows are written to the raw feed tables under a folder named for the
batch id, replacing any earlier attempt of the same batch: with the
checkpoint, each export line lands exactly once however often the job is
stopped and restarted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.session import stable_dir
from macrolens.sources import sinks
from macrolens.sources.csv_lines import FEEDS, land_all_feeds
from macrolens.sources.raw import LOAD_TIME, RAW_SCHEMAS
from macrolens.streaming.common import read_stream, run_to_completion, table_path

GENERIC_FIELDS = ["name", "code", "period", "date", "value"]


def land_batch_into(out_root: str):
    """A foreachBatch function appending one batch to the raw feed tables."""
    def land(batch: DataFrame, batch_id: int) -> None:
        landed, quarantine = land_all_feeds(batch)
        landed = landed.persist()
        for feed, fields in FEEDS.items():
            rows = landed.where(F.col("feed") == feed).select(
                "file_name", "line_no",
                *[F.col(g).alias(f) for g, f in zip(GENERIC_FIELDS, fields)], LOAD_TIME)
            sinks.write_batch(rows, f"{out_root}/{feed}", batch_id)
        sinks.write_batch(quarantine, f"{out_root}/quarantine", batch_id)
        landed.unpersist()
    return land


def start_landing_stream(spark: SparkSession, folder: str, out_root: str,
                         checkpoint: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the streaming landing; returns the running query."""
    stream = read_stream(spark, folder, RAW_SCHEMAS["indicator_csv"], glob, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(land_batch_into(out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landed_feeds(spark: SparkSession, out_root: str) -> DataFrame:
    """Both landed feed tables as one, with a ``feed`` column and generic names."""
    parts = []
    for feed, fields in FEEDS.items():
        table = sinks.read_batches(spark, f"{out_root}/{feed}")
        parts.append(table.select(F.lit(feed).alias("feed"), "file_name", "line_no",
                                  *[F.col(f).alias(g) for f, g in zip(fields, GENERIC_FIELDS)],
                                  LOAD_TIME))
    return reduce(DataFrame.unionByName, parts)


def stream_land_indicator_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export lines into both raw feed tables and return them.

    Later runs over the same folder resume from its checkpoint and read only new
    files: add input files, never replace one under its name.
    """
    work = stable_dir(spark, "stream-landing", source_dir)
    query = start_landing_stream(spark, table_path(source_dir, "indicator_csv"),
                                 f"{work}/out", f"{work}/checkpoint")
    run_to_completion(query)
    return read_landed_feeds(spark, f"{work}/out")
