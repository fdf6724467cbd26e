"""Alert on country-years that one indicator feed delivered and the other did not.

For every country-year the job keeps when each feed first delivered it: one row per
country and year, however many observations arrive.  An alert is stored as soon as no
row still to come can change it, that is once both feeds have moved on to a later sync
(a day of load times).  One feed may run ahead of the other or stop altogether, so
readers also get what is overdue by the newest load of either feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.functions.text import normalize_key
from macrolens.operators.countries import stg_country_mapping
from macrolens.operators.staging import stage_cpi, stage_unemployment
from macrolens.session import stable_dir
from macrolens.sources import sinks
from macrolens.sources.csv_lines import FEEDS
from macrolens.sources.raw import LOAD_TIME, RAW_SCHEMAS, read_raw
from macrolens.streaming.common import read_stream, run_to_completion, table_path
from macrolens.streaming.landing import GENERIC_FIELDS

CPI, UNEMPLOYMENT = "cpi_indice", "desempleo"
KEY = ["country_code", "year"]
ALERT_COLUMNS = [*KEY, "present_feed", "first_loaded_at", "deadline"]
WAIT_DAYS = 8


def both_feeds(read) -> DataFrame:
    """The rows of both raw feeds under common names; ``read`` gives a feed by name."""
    return reduce(DataFrame.unionByName, [
        read(feed).select(F.lit(feed).alias("feed"), *[F.col(f).alias(g) for f, g in
                                                       zip(fields, GENERIC_FIELDS)], LOAD_TIME)
        for feed, fields in FEEDS.items()])


def first_deliveries(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """When each feed first delivered a country-year, one column per feed."""
    def staged(feed, stage):
        raw = rows.where(F.col("feed") == feed).select(
            *[F.col(g).alias(f) for f, g in zip(FEEDS[feed], GENERIC_FIELDS)], LOAD_TIME)
        return stage(raw, mapping, strict=False).select(
            normalize_key("country_code").alias("country_code"), normalize_key("year").alias("year"),
            *[(F.col("loaded_at") if f == feed else F.lit(None).cast("timestamp_ntz")).alias(f)
              for f in FEEDS])
    return _earliest(staged(CPI, stage_cpi).unionByName(staged(UNEMPLOYMENT, stage_unemployment))
                     .where("country_code is not null"))


def _earliest(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(*KEY).agg(*[F.min(f).alias(f) for f in FEEDS])


def overdue(deliveries: DataFrame, newest: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Country-years whose second feed missed the deadline; ``final`` if that cannot change.

    ``newest`` is one row with the newest load time of each feed.
    """
    cpi_first = F.coalesce(F.col(CPI) <= F.col(UNEMPLOYMENT), F.col(UNEMPLOYMENT).isNull())
    clock = newest.select(*[F.col(f).cast("string") for f in FEEDS]).first()

    def of(present: Column, prefix: str = "") -> Column:
        return F.when(present, F.col(prefix + CPI)).otherwise(F.col(prefix + UNEMPLOYMENT))

    waited = (deliveries.withColumns({f"_{f}": F.lit(clock[f]).cast("timestamp_ntz") for f in FEEDS})
              .withColumn("first_loaded_at", of(cpi_first))
              .withColumn("deadline", F.col("first_loaded_at") + F.make_dt_interval(F.lit(wait_days))))
    late = F.when(of(~cpi_first).isNotNull(), of(~cpi_first) > F.col("deadline")).otherwise(
        F.col("deadline") <= F.greatest(*[f"_{f}" for f in FEEDS]))
    final = ((F.to_date(of(~cpi_first, "_")) > F.to_date("deadline"))
             & (F.to_date(of(cpi_first, "_")) > F.to_date("first_loaded_at")))
    return waited.where(late).select(
        *KEY, F.when(cpi_first, CPI).otherwise(UNEMPLOYMENT).alias("present_feed"),
        "first_loaded_at", "deadline", F.coalesce(final, F.lit(False)).alias("final"))


def alert_batch_into(root: str, mapping: DataFrame, wait_days: int = WAIT_DAYS):
    """A foreachBatch function that stores deliveries and appends new final alerts.

    Each batch reads the state of the batch before and writes its own, so a replayed
    batch raises the same alerts in the same place.
    """
    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def state(table, i):
            return spark.read.parquet(sinks.batch_path(f"{root}/{table}", i))

        deliveries = first_deliveries(batch, mapping)
        newest = batch.select(*[F.when(F.col("feed") == f, F.col(LOAD_TIME)).alias(f) for f in FEEDS])
        if batch_id:
            deliveries = _earliest(deliveries.unionByName(state("deliveries", batch_id - 1)))
            newest = newest.unionByName(state("newest", batch_id - 1))
        sinks.write_batch(deliveries, f"{root}/deliveries", batch_id)
        sinks.write_batch(newest.agg(*[F.max(f).alias(f) for f in FEEDS]), f"{root}/newest", batch_id)

        def final(i):
            return overdue(state("deliveries", i), state("newest", i), wait_days).where("final")

        alerts = final(batch_id).select(*ALERT_COLUMNS)
        if batch_id:
            alerts = alerts.join(final(batch_id - 1), KEY, "left_anti")
        sinks.write_batch(alerts, f"{root}/alerts", batch_id)
    return alert


def start_counterpart_alerts(spark: SparkSession, folders: dict[str, str], crosswalk: DataFrame,
                             root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True, wait_days: int = WAIT_DAYS):
    """Start watching both feeds, each in its folder; returns the running query."""
    stream = both_feeds(lambda feed: read_stream(
        spark, folders[feed], RAW_SCHEMAS[feed], max_files_per_trigger=max_files_per_trigger))
    writer = (stream.writeStream
              .foreachBatch(alert_batch_into(root, stg_country_mapping(crosswalk), wait_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, root: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    """The stored alerts and those overdue by the newest load of either feed."""
    stored = sinks.read_batches(spark, f"{root}/alerts")
    last = spark.read.parquet(f"{root}/newest").agg(F.max("batch")).first()[0]
    deliveries, newest = (spark.read.parquet(sinks.batch_path(f"{root}/{table}", last))
                          for table in ("deliveries", "newest"))
    waiting = overdue(deliveries, newest, wait_days).where("not final")
    return stored.unionByName(waiting.select(*ALERT_COLUMNS))


def stream_missing_counterparts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-years that one indicator feed delivered and the other not within eight days.

    Later runs over the same folder resume from its checkpoint and read only new
    files: add input files, never replace one under its name.
    """
    work = stable_dir(spark, "stream-counterparts", source_dir)
    run_to_completion(start_counterpart_alerts(
        spark, {feed: table_path(source_dir, feed) for feed in FEEDS},
        read_raw(spark, source_dir, "country_crosswalk"), f"{work}/out", f"{work}/checkpoint"))
    return read_alerts(spark, f"{work}/out")
