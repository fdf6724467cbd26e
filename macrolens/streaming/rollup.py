"""Keep the project rollup current while landed project rows stream in.

The rollup's state is one row per (country, approval year), bounded by the
calendar and the country list however many projects arrive, so the query
runs in complete mode and republishes the whole rollup after every
micro-batch as a new release; readers always see a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.operators.countries import stg_country_mapping
from macrolens.operators.marts import ROLLUP_COLUMNS, project_rollup
from macrolens.operators.staging import stage_projects
from macrolens.session import stable_dir
from macrolens.sources import sinks
from macrolens.sources.raw import RAW_SCHEMAS, read_raw
from macrolens.streaming.common import read_stream, run_to_completion, table_path

TABLE = "project_rollup"


def start_rollup_stream(spark: SparkSession, folder: str, crosswalk: DataFrame,
                        out_root: str, checkpoint: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the streaming rollup; returns the running query.

    Rows are staged with the batch staging rules (a stream-static join to the
    crosswalk) and aggregated in Spark's checkpointed state store, so a
    restart with the same ``checkpoint`` neither loses nor double-counts a
    row.  Each micro-batch publishes release ``batch_id`` of the rollup.
    """
    stream = read_stream(spark, folder, RAW_SCHEMAS["proyectos_bid"], glob, max_files_per_trigger)
    rollup = project_rollup(stage_projects(stream, stg_country_mapping(crosswalk)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        release = f"{batch_id:012d}"
        sinks.write_release_table(batch.select(*ROLLUP_COLUMNS), out_root, release, TABLE)
        sinks.publish_release(batch.sparkSession, out_root, release)

    writer = (rollup.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_project_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed project table through the rollup and return the
    published result once all input is processed.

    Later runs over the same folder resume from its checkpoint and read only new
    files: add input files, never replace one under its name.
    """
    work = stable_dir(spark, "stream-rollup", source_dir)
    query = start_rollup_stream(spark, table_path(source_dir, "proyectos_bid"),
                                read_raw(spark, source_dir, "country_crosswalk"),
                                f"{work}/out", f"{work}/checkpoint")
    run_to_completion(query)
    return sinks.read_published(spark, f"{work}/out", TABLE)
