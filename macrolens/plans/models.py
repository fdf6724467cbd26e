"""The eight models of the warehouse as jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.plans.context import DEFAULT_AS_OF, Models


def stg_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crosswalk without repeated rows."""
    return Models(spark, source_dir).mapping


def stg_bid_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed projects with the country resolved by bank code."""
    return Models(spark, source_dir).stg_projects


def stg_cpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed CPI feed with the country resolved by either code."""
    return Models(spark, source_dir).stg_cpi


def stg_unemployment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed unemployment feed with invalid observations dropped."""
    return Models(spark, source_dir).stg_unemployment


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension with an MD5 key."""
    return Models(spark, source_dir).dim


def fact_financial_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unemployment and CPI aligned by country and year (full outer)."""
    return Models(spark, source_dir).fact


def mart_annual_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual CPI inflation of the ten years up to mid-2026, sorted."""
    return Models(spark, source_dir).inflation(DEFAULT_AS_OF, 10)


def mart_country_financial_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped indicator rows with project totals and the simple risk index."""
    return Models(spark, source_dir).risk


def project_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project totals per country and approval year."""
    return Models(spark, source_dir).rollup
