"""Staging models: clean and type the three raw feeds.

No staging model deduplicates: every kept raw row gives one staged row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.dates import (
    parse_timestamp_12h, parse_timestamp_24h, parse_timestamp_safe,
    year_from_approval, year_from_period_digits, year_from_period_first)
from macrolens.functions.text import (
    normalize_key, parse_decimal_comma, parse_decimal_spaced, parse_double,
    trim_spaces)
from macrolens.operators.filters import (
    four_characters, is_numeric_text, not_sentinel, required, valid_observation)
from macrolens.operators.countries import (
    MATCH_CODE, MATCH_NAME, any_code_lookup, bank_code_lookup,
    resolve_country)

# Placeholders that mark a project's country code as junk (compared after
# trimming and upper-casing; NULL is junk too).
PROJECT_JUNK_CODES = ["NULL", "NA", "", "CNTRY_CD"]
# Placeholders and header text in the CPI feed's code and name columns.
CPI_JUNK_CODES = ["NULL", "NA", "", "COUNTRY_CODE", "ISO"]
CPI_HEADER_NAMES = ["COUNTRY_NAME", "VALOR", "NOMBRE_PAIS"]

STG_PROJECT_COLUMNS = [
    "project_id", "project_name", "approval_year", "approval_date",
    "signature_date", "country_code", "country_name", "status", "sector",
    "subsector", "operation_type", "amount_approved_usd", "total_cost_usd",
    "local_counterpart_usd", "environmental_category", "status_code",
    "loaded_at"]
STG_CPI_COLUMNS = ["country_name", "country_code", "year", "record_date",
                   "cpi_value", "loaded_at"]
STG_UNEMPLOYMENT_COLUMNS = ["country_name", "country_code", "year",
                            "record_date", "unemployment_rate", "loaded_at"]

_KEY = "_code_key"


def project_keep_condition():
    """Keep rule of staged projects: a readable cost and a real country code."""
    return is_numeric_text("totl_cost_orig") & not_sentinel("cntry_cd", PROJECT_JUNK_CODES)


def stage_projects(raw: DataFrame, mapping: DataFrame,
                   carry: list[str] | None = None,
                   broadcast: bool | None = None) -> DataFrame:
    """Clean and type raw project rows.

    Drops rows whose comma-repaired cost is not a number or whose country
    code is junk, resolves the country by bank code only (an ISO3 code keeps
    its raw name), and parses dates and amounts.  Only the total cost gets
    the comma repair; the approved amount and local counterpart do not.
    Columns named in ``carry`` are passed through in front; ``broadcast``
    says whether the crosswalk is small enough to ship to every executor
    (None: count it).
    """
    kept = raw.where(project_keep_condition()) \
        .withColumn(_KEY, normalize_key("cntry_cd"))
    joined = resolve_country(kept, _KEY, bank_code_lookup(mapping), broadcast)
    approval_date = parse_timestamp_safe("apprvl_dt")
    return joined.select(
        *(carry or []),
        F.col("oper_num").alias("project_id"),
        F.col("oper_nm").alias("project_name"),
        year_from_approval("apprvl_dt", approval_date).alias("approval_year"),
        approval_date.alias("approval_date"),
        parse_timestamp_safe("sign_dt").alias("signature_date"),
        F.coalesce(F.col(MATCH_CODE), F.col(_KEY)).alias("country_code"),
        F.coalesce(F.col(MATCH_NAME), F.col("cntry_nm")).alias("country_name"),
        F.col("publc_sts_nm").alias("status"),
        F.col("sector_nm").alias("sector"),
        F.col("subsector_nm").alias("subsector"),
        F.col("opertyp_nm").alias("operation_type"),
        parse_double("orig_apprvd_useq_amnt").alias("amount_approved_usd"),
        parse_decimal_comma("totl_cost_orig").alias("total_cost_usd"),
        parse_double("loc_cntrprt").alias("local_counterpart_usd"),
        F.col("envmntl_clssfctn_cd").alias("environmental_category"),
        F.col("sts_cd").alias("status_code"),
        F.col("_airbyte_extracted_at").alias("loaded_at"),
    )


def cpi_keep_condition():
    """Row filter of the CPI feed, applied before the lookup."""
    return (is_numeric_text("value") & not_sentinel("iso", CPI_JUNK_CODES)
            & ~normalize_key("country_name").isin(CPI_HEADER_NAMES))


def stage_cpi(raw: DataFrame, mapping: DataFrame, strict: bool = True,
              carry: list[str] | None = None, broadcast: bool | None = None) -> DataFrame:
    """Clean and type the raw CPI feed.

    Drops header rows, junk codes and unreadable values, resolves the country
    by bank code or ISO3 code, derives the year (rows whose year is not four
    characters are dropped) and reads the record date.  With ``strict`` a
    kept row whose date cannot be read fails the job; otherwise it gets a
    NULL date.  Columns named in ``carry`` are passed through in front.
    """
    carry = carry or []
    kept = raw.where(cpi_keep_condition()).withColumn(_KEY, normalize_key("iso"))
    joined = resolve_country(kept, _KEY, any_code_lookup(mapping), broadcast)
    shaped = joined.select(
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
        F.coalesce(F.col(MATCH_NAME), F.col("country_name")).alias("country_name"),
        F.coalesce(F.col(MATCH_CODE), F.col(_KEY)).alias("country_code"),
        year_from_period_digits("period", "date").alias("year"),
        F.col("date").alias("_date"),
        parse_decimal_comma("value").alias("cpi_value"),
        F.col("_airbyte_extracted_at").alias("loaded_at"),
    ).where(four_characters("year"))
    # The date is read only on rows that survived the year filter, so a
    # strict parse fails the job only for rows that would be published.
    return shaped.select(
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
        "country_name", "country_code", "year",
        parse_timestamp_12h("_date", strict).alias("record_date"),
        "cpi_value", "loaded_at")


def unemployment_keep_condition():
    """Row filter of the unemployment feed, applied before the lookup.

    Code ``NA`` is a real economy here, so no placeholder list applies.
    """
    return required(["isoalpha3", "country"], ["isoalpha3"])


def unemployment_valid_condition():
    """Keep rule after shaping: an integer four-character year and a rate."""
    return valid_observation("year", "unemployment_rate")


def stage_unemployment(raw: DataFrame, mapping: DataFrame,
                       strict: bool = True, carry: list[str] | None = None,
                       broadcast: bool | None = None) -> DataFrame:
    """Clean and type the raw unemployment feed.

    Resolves the country by ISO3 or bank code (a miss keeps the trimmed raw
    name), derives the year and rate, drops invalid observations, then reads
    the record date.  With ``strict`` a kept row with an unreadable slash
    date fails the job; otherwise its date is NULL.  Columns named in
    ``carry`` are passed through in front.
    """
    carry = carry or []
    kept = raw.where(unemployment_keep_condition()) \
        .withColumn(_KEY, normalize_key("isoalpha3"))
    joined = resolve_country(kept, _KEY, any_code_lookup(mapping), broadcast)
    shaped = joined.select(
        *[F.col(c).alias(f"_carry_{c}") for c in carry],
        F.coalesce(F.col(MATCH_NAME), trim_spaces("country")).alias("country_name"),
        F.coalesce(F.col(MATCH_CODE), F.col(_KEY)).alias("country_code"),
        year_from_period_first("period", "date").alias("year"),
        F.col("date").alias("_date"),
        parse_decimal_spaced("value").alias("unemployment_rate"),
        F.col("_airbyte_extracted_at").alias("loaded_at"),
    ).where(unemployment_valid_condition())
    return shaped.select(
        *[F.col(f"_carry_{c}").alias(c) for c in carry],
        "country_name", "country_code", "year",
        parse_timestamp_24h("_date", strict).alias("record_date"),
        "unemployment_rate", "loaded_at")
