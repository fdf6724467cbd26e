"""Jobs that land CSV export lines into the raw indicator tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.plans.context import Models
from macrolens.sources.csv_lines import land_all_feeds, land_feed, repair_lines


def land_cpi_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """CPI export lines parsed into raw CPI rows (quarantine apart)."""
    landed, _ = land_feed(Models(spark, source_dir).raw("indicator_csv"), "cpi_indice")
    return landed


def land_unemployment_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unemployment export lines parsed into raw unemployment rows."""
    landed, _ = land_feed(Models(spark, source_dir).raw("indicator_csv"), "desempleo")
    return landed


def indicator_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines of both feeds with a wrong number of fields."""
    _, quarantine = land_all_feeds(Models(spark, source_dir).raw("indicator_csv"))
    return quarantine


def repair_indicator_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined export lines whose fields can be told apart after all."""
    return repair_lines(Models(spark, source_dir).raw("indicator_csv"))
