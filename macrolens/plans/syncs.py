"""Jobs that follow the feeds from sync to sync: merging, checking, recovering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.operators import indicator_values, staging, trends
from macrolens.operators.recovery import with_recovered_codes
from macrolens.plans.context import Models
from macrolens.sources import sinks
from macrolens.sources.csv_lines import land_feed
from macrolens.sources.raw import LOAD_TIME

# Syncs from this time on are the later ones of the risk mart's comparison.
LATER_SYNCS = "2026-03-09 00:00:00"


def _by_period(m: Models, cpi: DataFrame, unemployment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both raw feeds staged and keyed by their raw period.  Record dates are not
    used, so an unreadable one does not matter here."""
    options = {"strict": False, "carry": ["period"], "broadcast": m.small_lookup}
    return (indicator_values.period_rows(staging.stage_cpi(cpi, m.mapping, **options), "cpi_value"),
            indicator_values.period_rows(
                staging.stage_unemployment(unemployment, m.mapping, **options), "unemployment_rate"))


def upsert_indicators(spark: SparkSession, source_dir: str,
                      state_root: str | None = None) -> DataFrame:
    """One current value per indicator, country and period.

    With ``state_root`` the feeds are merged into the table stored there, which
    may hold earlier syncs; otherwise the result rests on ``source_dir`` alone.
    """
    m = Models(spark, source_dir)
    cpi, unemployment = _by_period(m, m.raw("cpi_indice"), m.raw("desempleo"))
    rows = (cpi.withColumn("indicator", F.lit("cpi"))
            .unionByName(unemployment.withColumn("indicator", F.lit("unemployment"))))
    if state_root is None:
        return indicator_values.merge_indicator_values(rows)
    return sinks.merge_published(spark, state_root, "indicator_values", lambda stored:
                                 indicator_values.merge_indicator_values(rows, stored))


def reconcile_indicator_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-periods of the landed indicator tables against the CSV exports."""
    m = Models(spark, source_dir)

    def side(cpi, unemployment):
        cpi, unemployment = _by_period(m, cpi, unemployment)
        return (cpi.withColumn("feed", F.lit("cpi_indice"))
                .unionByName(unemployment.withColumn("feed", F.lit("desempleo"))))

    exports = [land_feed(m.raw("indicator_csv"), feed)[0] for feed in ("cpi_indice", "desempleo")]
    return indicator_values.compare_with_exports(
        side(*exports), side(m.raw("cpi_indice"), m.raw("desempleo")))


def recover_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that staging would keep if their country's name gave their code."""
    m = Models(spark, source_dir)
    carry = ["_raw_code", "_found"]

    def recovered(table, code, name, stage, value, year="year", project=F.lit(None), **options):
        rows = with_recovered_codes(m.raw(table), code, name, m.mapping, m.small_lookup)
        staged = stage(rows, m.mapping, carry=carry, broadcast=m.small_lookup, **options)
        return staged.select(F.lit(table).alias("source_table"),
                             project.cast("string").alias("project_id"),
                             F.col("_raw_code").alias("raw_code"), F.col("_found").alias("country_code"),
                             F.col(year).alias("year"), F.col(value).alias("value"), "loaded_at")

    return (recovered("proyectos_bid", "cntry_cd", "cntry_nm", staging.stage_projects,
                      "total_cost_usd", "approval_year", F.col("project_id"))
            .unionByName(recovered("cpi_indice", "iso", "country_name", staging.stage_cpi,
                                   "cpi_value", strict=False))
            .unionByName(recovered("desempleo", "isoalpha3", "country", staging.stage_unemployment,
                                   "unemployment_rate", strict=False)))


def risk_mart_sync_changes(spark: SparkSession, source_dir: str,
                           since: str = LATER_SYNCS) -> DataFrame:
    """Country-years of the risk mart fed by syncs from ``since`` on, before and after."""
    now = Models(spark, source_dir)
    earlier = F.col(LOAD_TIME) < F.lit(since).cast("timestamp_ntz")
    then = Models(spark, source_dir, tables={
        "country_crosswalk": now.raw("country_crosswalk"),
        **{t: now.raw(t).where(earlier) for t in ("proyectos_bid", "cpi_indice", "desempleo")}})
    fed = trends.fed_keys(now.stg_unemployment, now.stg_cpi, now.stg_projects, since)
    return trends.risk_changes(trends.risk_summary(then.mapped_keys, then.rollup, "before"),
                               trends.risk_summary(now.mapped_keys, now.rollup, "after"), fed)
