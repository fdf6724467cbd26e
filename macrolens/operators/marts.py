"""Marts: country dimension, indicator fact, inflation series, risk score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.metrics import (
    latest_load_time, percent_change, risk_index, surrogate_key)
from macrolens.functions.text import normalize_key
from macrolens.operators.filters import four_characters, recent_years
from macrolens.operators.joins import broadcast_if_small

# Status text of a project in execution; compared exactly (case, accent in
# composed form, and spaces matter).
ACTIVE_STATUS = "Implementación"

FACT_COLUMNS = ["country_key", "country_code", "year", "unemployment_rate",
                "cpi_value", "loaded_at"]
INFLATION_COLUMNS = ["country_name", "country_code", "year", "cpi_actual",
                     "cpi_anterior", "inflacion_anual_pct"]
RISK_COLUMNS = ["country_name", "country_code", "year", "unemployment_rate",
                "cpi_value", "total_projects_bid", "total_investment_bid",
                "avg_project_cost_bid", "active_projects", "simple_risk_index"]
ROLLUP_COLUMNS = ["country_code", "approval_year", "total_projects_bid",
                  "total_investment_bid", "avg_project_cost_bid", "active_projects"]


def build_dim_countries(mapping: DataFrame) -> DataFrame:
    """One row per crosswalk row: MD5 key, normalised ISO3 code and name."""
    code = normalize_key("iso3_code")
    return mapping.select(surrogate_key(code).alias("country_key"),
                          code.alias("country_code"), "country_name")


def _indicator_side(df: DataFrame, value: str, loaded: str) -> DataFrame:
    return (df.where(F.col("country_code").isNotNull())
            .select(normalize_key("country_code").alias("country_code"),
                    normalize_key("year").alias("year"),
                    F.col(value), F.col("loaded_at").alias(loaded)))


def build_fact_indicators(unemployment: DataFrame, cpi: DataFrame) -> DataFrame:
    """Align staged unemployment and CPI on (country_code, year).

    Full outer semantics: one-sided rows are kept, and m unemployment rows
    and n CPI rows of one key give m*n rows.  Nothing deduplicates; use
    :func:`macrolens.operators.quality.fact_key_fanout` to guard the join.

    The full outer join is written as an inner join plus the two anti joins.
    Spark cannot split a skewed key of a full outer join, but it can split
    one of an inner or anti join, so a country-year holding a large share of
    the rows is spread over several tasks.
    """
    u = _indicator_side(unemployment, "unemployment_rate", "_u_loaded")
    c = _indicator_side(cpi, "cpi_value", "_c_loaded")
    keys = ["country_code", "year"]
    both = u.join(c, keys, "inner")
    # The anti joins only need the other side's distinct keys, combined per
    # task before they shuffle.
    u_keys, c_keys = u.select(*keys).distinct(), c.select(*keys).distinct()
    only_u = (u.join(c_keys, keys, "left_anti")
              .withColumn("cpi_value", F.lit(None).cast("double"))
              .withColumn("_c_loaded", F.lit(None).cast("timestamp_ntz")))
    only_c = (c.join(u_keys, keys, "left_anti")
              .withColumn("unemployment_rate", F.lit(None).cast("double"))
              .withColumn("_u_loaded", F.lit(None).cast("timestamp_ntz")))
    joined = both.unionByName(only_u).unionByName(only_c)
    return joined.select(
        surrogate_key("country_code").alias("country_key"),
        "country_code", "year", "unemployment_rate", "cpi_value",
        latest_load_time("_u_loaded", "_c_loaded").alias("loaded_at"))


def build_annual_inflation(cpi: DataFrame, as_of: dt.date | str | None = None,
                           years: int = 10) -> DataFrame:
    """Annual inflation per country from the staged CPI series.

    ``cpi_anterior`` is the previous *row's* CPI within the country, rows
    ordered by the year text, then record date (NULLs last), CPI value and
    name.  The change is rounded to two places and NULL unless the previous
    value is positive.  Only then are rows older than ``year(as_of) - years``
    dropped, so the oldest kept year still has a predecessor.  ``as_of``
    defaults to today.  Sorted by country ascending, year descending.
    """
    with_prev = previous_cpi(cpi)
    out = with_prev.select(
        "country_name", "country_code", "year",
        F.col("cpi_value").alias("cpi_actual"),
        F.col("cpi_anterior"),
        percent_change("cpi_value", "cpi_anterior").alias("inflacion_anual_pct"))
    return (out.where(recent_years("year", as_of, years))
            .orderBy(F.col("country_code").asc(), F.col("year").desc()))


# Stands in for a missing record date when ordering: NULL dates sort last.
_LAST_DATE = dt.datetime(9999, 12, 31)


def previous_cpi(cpi: DataFrame) -> DataFrame:
    """Staged CPI rows with ``cpi_anterior``, the previous row's value.

    Equivalent to ``lag(cpi_value) over (partition by country_code order by
    year, record_date nulls last, cpi_value, country_name)``, but no task
    ever sorts a whole country: rows are ordered within (country, year), and
    the first row of each year takes the last value of the country's
    previous year from a per-year summary.  The summary is two map-side
    combined aggregations (the last row of a year has the latest date and,
    among those, the largest value), so it shuffles one row per country, year
    and date rather than the rows themselves.
    """
    rows = cpi.select("country_name", "country_code", "year", "record_date", "cpi_value")
    inner = Window.partitionBy("country_code", "year").orderBy(
        F.col("record_date").asc_nulls_last(), F.col("cpi_value"), F.col("country_name"))
    ranked = (rows.withColumn("_prev_in", F.lag("cpi_value").over(inner))
              .withColumn("_pos", F.row_number().over(inner)))
    date_key = F.coalesce(F.col("record_date"), F.lit(_LAST_DATE).cast("timestamp_ntz"))
    per_date = (rows.groupBy("country_code", "year", date_key.alias("_d"))
                .agg(F.max("cpi_value").alias("_v")))
    last = per_date.groupBy("country_code", "year").agg(F.max_by("_v", "_d").alias("_last"))
    across = Window.partitionBy("country_code").orderBy("year")
    carried = last.select("country_code", "year",
                          F.lag("_last").over(across).alias("_prev_year"))
    return (ranked.join(carried, ["country_code", "year"], "left")
            .select("country_name", "country_code", "year", "record_date", "cpi_value",
                    F.when(F.col("_pos") == 1, F.col("_prev_year"))
                    .otherwise(F.col("_prev_in")).alias("cpi_anterior")))


def project_rollup(projects: DataFrame) -> DataFrame:
    """Project totals per (country_code, approval_year).

    Only rows whose approval year is four characters count.  The count is of
    non-NULL project ids (not distinct); investment is the sum and mean of
    total cost; active projects have exactly the active status (0 if none).
    Partial aggregation runs before the shuffle, so a country with a third
    of all projects still sends one row per task.
    """
    return finish_rollup(project_parts(projects))


def project_parts(projects: DataFrame) -> DataFrame:
    """Partial sums of the rollup, which can be added up over any split of the projects."""
    kept = projects.where(four_characters("approval_year"))
    # Sums of doubles depend on the order of the rows.  Costs are summed as exact
    # decimals; only what no decimal holds is added as a double.
    exact = F.col("total_cost_usd").try_cast("decimal(28,6)")
    return (kept.groupBy(normalize_key("country_code").alias("country_code"),
                         normalize_key("approval_year").alias("approval_year"))
            .agg(F.count("project_id").alias("projects"), F.sum(exact).alias("exact"),
                 F.sum(F.when(exact.isNull(), F.col("total_cost_usd"))).alias("rest"),
                 F.count("total_cost_usd").alias("costs"),
                 F.count_if(F.col("status") == ACTIVE_STATUS).alias("active")))


def finish_rollup(parts: DataFrame) -> DataFrame:
    """The rollup from its partial sums."""
    total = F.col("exact").cast("double")
    total = F.when(F.col("rest").isNull(), total).otherwise(F.col("rest") + F.coalesce(total, F.lit(0.0)))
    return parts.select(
        "country_code", "approval_year", F.col("projects").alias("total_projects_bid"),
        total.alias("total_investment_bid"),
        (total / F.nullif("costs", F.lit(0))).alias("avg_project_cost_bid"),
        F.col("active").alias("active_projects"))


def build_country_risk(rollup: DataFrame, fact: DataFrame, dim: DataFrame,
                       broadcast: bool | None = None, carry: list[str] = ()) -> DataFrame:
    """Mapped fact rows with that year's project totals and the risk index.

    Inner join to the dimension drops unmapped countries; a left join on
    (country, year = approval year) adds the totals (NULL without projects).
    Repeated fact rows stay repeated.  ``broadcast`` says whether the
    dimension may be shipped to every executor (None: count it).  Columns of the
    fact named in ``carry`` are passed through at the end.
    """
    financials = fact.select(normalize_key("country_code").alias("country_code"),
                             normalize_key("year").alias("year"),
                             "unemployment_rate", "cpi_value", *carry)
    countries = dim.select(normalize_key("country_code").alias("country_code"),
                           "country_name")
    totals = rollup.withColumnRenamed("approval_year", "year")
    if broadcast is None:
        countries = broadcast_if_small(countries)
    elif broadcast:
        countries = F.broadcast(countries)
    joined = (financials.join(countries, "country_code", "inner")
              .join(totals, ["country_code", "year"], "left"))
    return joined.select(
        "country_name", "country_code", "year", "unemployment_rate", "cpi_value",
        "total_projects_bid", "total_investment_bid", "avg_project_cost_bid",
        "active_projects",
        risk_index("unemployment_rate", "cpi_value").alias("simple_risk_index"), *carry)
