"""Reporting jobs over one source folder: quality, projects and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.operators import country_series, indicators, projects, quality, trends
from macrolens.operators import staging
from macrolens.plans.context import DEFAULT_AS_OF, Models

# Reference time of the freshness report.
FRESHNESS_AS_OF = "2026-03-20 00:00:00"
RAW_FEEDS = ["proyectos_bid", "cpi_indice", "desempleo"]


def _tables(m: Models, names) -> dict[str, DataFrame]:
    return {n: m.raw(n) for n in names}


# --- data quality -----------------------------------------------------------

def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five contract rules on the raw tables; raises if one fails."""
    rows = quality.quality_gate(quality.audit_sources(_tables(Models(spark, source_dir), RAW_FEEDS)))
    return spark.createDataFrame(rows, "table_name string, column_name string, rule string, "
                                       "failures bigint, passed boolean")


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text values that do not read as the type staging expects."""
    return quality.check_column_types(_tables(Models(spark, source_dir), RAW_FEEDS))


def rejected_rows_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows staging drops, per source and first failing reason."""
    return quality.rejected_rows_summary(_tables(Models(spark, source_dir), RAW_FEEDS))


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine: every raw row staging drops, with its reason."""
    return quality.rejected_rows_listing(_tables(Models(spark, source_dir), RAW_FEEDS))


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated raw rows per source."""
    m = Models(spark, source_dir)
    return quality.duplicate_raw_rows(_tables(m, RAW_FEEDS + ["project_documents"]))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per sync day and hours since the latest load, per source."""
    m = Models(spark, source_dir)
    return quality.source_freshness(_tables(m, RAW_FEEDS + ["project_documents"]),
                                    FRESHNESS_AS_OF)


def country_code_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each raw country code resolves against the crosswalk."""
    m = Models(spark, source_dir)
    return quality.country_code_resolution(_tables(m, RAW_FEEDS), m.mapping)


def country_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw names carried by each resolved country code."""
    m = Models(spark, source_dir)
    return quality.country_name_variants(_tables(m, RAW_FEEDS), m.mapping)


def fact_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-years whose repeated rows multiply fact rows."""
    m = Models(spark, source_dir)
    return quality.fact_key_fanout(m.stg_unemployment, m.stg_cpi)


def indicator_period_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period formats of the raw feeds and how many rows of each are staged."""
    m = Models(spark, source_dir)
    cpi, unemp = m.raw("cpi_indice"), m.raw("desempleo")
    staged_cpi = staging.stage_cpi(cpi, m.mapping, m.strict, carry=["period"],
                                   broadcast=m.small_lookup)
    staged_unemp = staging.stage_unemployment(unemp, m.mapping, m.strict, carry=["period"],
                                              broadcast=m.small_lookup)
    return indicators.indicator_period_mix(cpi, unemp, staged_cpi, staged_unemp)


def indicator_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged country-years carrying more than one value."""
    m = Models(spark, source_dir)
    return indicators.indicator_revisions(m.stg_unemployment, m.stg_cpi)


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year span, years present and missing years per series."""
    m = Models(spark, source_dir)
    return indicators.indicator_coverage(m.stg_unemployment, m.stg_cpi)


def cpi_year_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-year runs of each staged CPI series."""
    return indicators.cpi_year_gaps(Models(spark, source_dir).stg_cpi)


# --- projects -----------------------------------------------------------------

def approval_month_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.approval_month_seasonality(Models(spark, source_dir).stg_projects)


def approval_to_signature_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.approval_to_signature_lag(Models(spark, source_dir).stg_projects)


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.approx_cost_quantiles(Models(spark, source_dir).stg_projects)


def approx_distinct_project_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.approx_distinct_project_names(Models(spark, source_dir).stg_projects)


def investment_by_sector_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.investment_by_sector_year(Models(spark, source_dir).stg_projects)


def top_countries_by_investment(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.top_countries_by_investment(Models(spark, source_dir).rollup)


def project_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.project_status_breakdown(Models(spark, source_dir).stg_projects)


def top_projects_by_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.top_projects_by_cost(Models(spark, source_dir).stg_projects)


def sector_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.sector_concentration(Models(spark, source_dir).stg_projects)


def local_counterpart_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.local_counterpart_ratio(Models(spark, source_dir).stg_projects)


def cumulative_investment(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.cumulative_investment(Models(spark, source_dir).rollup)


def investment_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.investment_share_by_country(Models(spark, source_dir).rollup)


def operation_type_mix_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.operation_type_mix_by_decade(Models(spark, source_dir).stg_projects)


def project_name_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.project_name_terms(Models(spark, source_dir).stg_projects)


def projects_without_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Models(spark, source_dir)
    return projects.projects_without_indicators(m.rollup, m.indicator_keys, m.dim)


def indicators_without_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Models(spark, source_dir)
    return projects.indicators_without_projects(m.mapped_keys, m.rollup)


def risk_index_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.risk_index_components(Models(spark, source_dir).risk)


def risk_ranking_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.risk_ranking_by_year(Models(spark, source_dir).mapped_keys)


def country_year_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Models(spark, source_dir)
    return projects.country_year_panel(m.indicator_keys, m.dim, m.stg_unemployment, m.stg_cpi, m.rollup)


def country_risk_without_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk index of every year, with missing indicators estimated between known ones."""
    return country_series.fill_gaps(country_year_panel(spark, source_dir))


def investment_against_volatility(spark: SparkSession, source_dir: str, years: int = 10) -> DataFrame:
    """Approved investment beside the volatility of the indicators up to that year."""
    return country_series.investment_against_volatility(country_year_panel(spark, source_dir), years)


def cost_waiting_in_high_inflation(spark: SparkSession, source_dir: str,
                                   threshold: float = 10.0) -> DataFrame:
    """Project cost approved but unsigned during each run of high-inflation years."""
    return country_series.cost_waiting_in_high_inflation(
        Models(spark, source_dir).stg_projects, country_year_panel(spark, source_dir), threshold)


def cpi_series_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years in which a country's price index leaves its trend."""
    return country_series.series_breaks(Models(spark, source_dir).stg_cpi)


def investment_indicator_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment against unemployment and inflation, zero to five years later."""
    m = Models(spark, source_dir)
    panel = projects.country_year_panel(m.indicator_keys, m.dim, m.stg_unemployment, m.stg_cpi, m.rollup)
    return trends.investment_indicator_lags(m.rollup, panel)


def country_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crosswalk country: latest indicators, latest inflation, portfolio."""
    m = Models(spark, source_dir)
    latest = indicators.latest_indicator_values(m.stg_unemployment, m.stg_cpi)
    inflation = indicators.annual_inflation_all_years(m.stg_cpi)
    return projects.country_profile(m.dim, latest, inflation, m.rollup)


# --- indicators ---------------------------------------------------------------

def inflation_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.inflation_volatility(Models(spark, source_dir).inflation(DEFAULT_AS_OF))


def rolling_inflation_3y(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.rolling_inflation(Models(spark, source_dir).inflation(DEFAULT_AS_OF), 3)


def unemployment_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.unemployment_change(Models(spark, source_dir).stg_unemployment)


def cpi_rebased(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.cpi_rebased(Models(spark, source_dir).stg_cpi, 2015)


def unemployment_cpi_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Models(spark, source_dir)
    return indicators.unemployment_cpi_correlation(m.stg_unemployment, m.stg_cpi)


def latest_indicator_values(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Models(spark, source_dir)
    return indicators.latest_indicator_values(m.stg_unemployment, m.stg_cpi)


def high_inflation_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.high_inflation_years(Models(spark, source_dir).stg_cpi, 50.0)


def cpi_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.cpi_trend_forecast(Models(spark, source_dir).stg_cpi)
