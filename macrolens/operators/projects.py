"""Reports over staged projects and the project rollup.

Per-country work is done by aggregation with map-side partial aggregates,
and top-k rankings use rank-filters that Spark limits per task before the
shuffle, so a country holding a third of all projects never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.metrics import RISK_WEIGHT_CPI, RISK_WEIGHT_UNEMPLOYMENT
from macrolens.functions.metrics import risk_index
from macrolens.functions.text import normalize_key
from macrolens.operators.joins import broadcast_if_small
from macrolens.operators.marts import ACTIVE_STATUS

# Maximal runs of Unicode letters: the words of a project name.
WORD_PATTERN = r"\p{L}+"


def _is_active():
    return F.coalesce(F.col("status") == ACTIVE_STATUS, F.lit(False))


def approval_month_seasonality(projects: DataFrame) -> DataFrame:
    """Approvals per calendar month, overall and active, with each month's share."""
    months = (projects.where(F.col("approval_date").isNotNull())
              .groupBy(F.month("approval_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("projects"),
                   F.count_if(_is_active()).alias("active"),
                   F.sum("total_cost_usd").alias("total_cost_usd")))
    # At most twelve rows remain, so one window over all of them is cheap.
    total = F.sum("projects").over(Window.partitionBy())
    return months.select("month", "projects", "active",
                         (F.col("projects") / total).alias("share"), "total_cost_usd")


def approval_to_signature_lag(projects: DataFrame) -> DataFrame:
    """Calendar days from approval to signature per country.

    The median is exact; Spark's percentile keeps one counter per distinct
    day count, which is bounded by the calendar, not by the row count.
    """
    lag = F.datediff(F.to_date("signature_date"), F.to_date("approval_date"))
    signed = (projects.where(F.col("approval_date").isNotNull()
                             & F.col("signature_date").isNotNull())
              .select("country_code", lag.alias("lag_days")))
    return signed.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("signed"),
        F.avg("lag_days").alias("mean_days"),
        F.median("lag_days").cast("double").alias("median_days"),
        F.count_if(F.col("lag_days") < 0).alias("negative_lags"))


def approx_cost_quantiles(projects: DataFrame, accuracy: int = 1000) -> DataFrame:
    """p50, p90 and p99 of total cost per country from mergeable sketches.

    The rank error is at most n / ``accuracy``; every value returned is one
    of the country's costs.
    """
    q = F.percentile_approx("total_cost_usd", [0.5, 0.9, 0.99], accuracy)
    return (projects.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country_code", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_project_names(projects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct project names per country."""
    named = projects.where(F.col("project_name").isNotNull())
    return named.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("project_name", rsd).cast("bigint").alias("distinct_names_est"))


def _four_char_year(projects: DataFrame) -> DataFrame:
    return projects.where(F.length("approval_year") == 4)


def investment_by_sector_year(projects: DataFrame) -> DataFrame:
    """Project count, total cost and countries per sector and approval year."""
    return (_four_char_year(projects).groupBy("sector", "approval_year")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.sum("total_cost_usd").alias("total_cost_usd"),
                 F.count_distinct("country_code").alias("countries")))


def top_countries_by_investment(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the largest total cost per approval year, ties kept."""
    w = Window.partitionBy("approval_year").orderBy(F.desc_nulls_last("total_investment_bid"))
    return (rollup.select("approval_year", "country_code", "total_investment_bid",
                          F.rank().over(w).alias("rank"))
            .where(F.col("rank") <= k))


def project_status_breakdown(projects: DataFrame) -> DataFrame:
    """Projects per country and exact status text, with the share of the country."""
    per = (projects.groupBy("country_code", "status")
           .agg(F.count(F.lit(1)).alias("projects")))
    total = F.sum("projects").over(Window.partitionBy("country_code"))
    return per.select("country_code", "status", "projects",
                      _is_active().alias("is_active"),
                      (F.col("projects") / total).alias("share"))


def top_projects_by_cost(projects: DataFrame, k: int = 5) -> DataFrame:
    """The k costliest projects of each country, ties kept.

    ``rank() <= k`` is planned as a group limit that runs in every task before
    the shuffle, so at most k rows plus ties per country and task move.
    """
    w = Window.partitionBy("country_code").orderBy(F.desc("total_cost_usd"))
    return (projects.select("country_code", "project_id", "project_name",
                            "total_cost_usd", F.rank().over(w).alias("rank"))
            .where(F.col("rank") <= k))


def sector_concentration(projects: DataFrame) -> DataFrame:
    """Herfindahl index of each country's cost across sectors and its top sector."""
    per = (projects.where(F.col("total_cost_usd") > 0)
           .groupBy("country_code", "sector")
           .agg(F.sum("total_cost_usd").alias("_cost")))
    # Rows left: countries x sectors, so these windows sort a handful each.
    by_country = Window.partitionBy("country_code")
    order = by_country.orderBy(F.desc("_cost"), F.asc_nulls_last("sector"))
    ranked = (per.withColumn("_total", F.sum("_cost").over(by_country))
              .withColumn("_pos", F.row_number().over(order)))
    share = F.col("_cost") / F.col("_total")
    return ranked.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("sectors"),
        F.first("_total").alias("total_cost_usd"),
        F.sum(share * share).alias("hhi"),
        F.max_by("sector", F.col("_pos") == 1).alias("top_sector"))


def local_counterpart_ratio(projects: DataFrame) -> DataFrame:
    """Share of project cost financed locally, per country and operation type."""
    kept = projects.where(F.col("local_counterpart_usd").isNotNull()
                          & F.col("total_cost_usd").isNotNull()
                          & (F.col("total_cost_usd") > 0))
    return (kept.groupBy("country_code", "operation_type")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.sum("local_counterpart_usd").alias("local_usd"),
                 F.sum("total_cost_usd").alias("cost_usd"))
            .withColumn("ratio", F.col("local_usd") / F.col("cost_usd")))


def cumulative_investment(rollup: DataFrame) -> DataFrame:
    """Running total of cost and projects per country over approval years."""
    year = F.col("approval_year").try_cast("int")
    per = (rollup.where(year.isNotNull())
           .groupBy("country_code", year.alias("approval_year"))
           .agg(F.sum(F.coalesce("total_investment_bid", F.lit(0.0))).alias("year_total"),
                F.sum("total_projects_bid").alias("_projects")))
    w = (Window.partitionBy("country_code").orderBy("approval_year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("country_code", "approval_year", "year_total",
                      F.sum("year_total").over(w).alias("cumulative"),
                      F.sum("_projects").over(w).cast("bigint").alias("projects_to_date"))


def investment_share_by_country(rollup: DataFrame) -> DataFrame:
    """Each country's share of a year's total project cost."""
    kept = rollup.where(F.col("total_investment_bid").isNotNull())
    year_total = F.sum("total_investment_bid").over(Window.partitionBy("approval_year"))
    return kept.select("approval_year", "country_code", "total_investment_bid",
                       F.when(year_total != 0, F.col("total_investment_bid") / year_total)
                       .alias("share"))


def operation_type_mix_by_decade(projects: DataFrame) -> DataFrame:
    """Counts and cost per operation type and decade, plus decade total rows
    (operation_type NULL); a missing type is labelled '(none)'."""
    year = F.col("approval_year").try_cast("int")
    kept = projects.where(year.isNotNull()).select(
        (F.floor(year / 10) * 10).cast("int").alias("decade"),
        F.coalesce("operation_type", F.lit("(none)")).alias("operation_type"),
        "total_cost_usd")
    rolled = (kept.rollup("decade", "operation_type")
              .agg(F.count(F.lit(1)).alias("projects"),
                   F.sum("total_cost_usd").alias("total_cost_usd"),
                   F.grouping_id().alias("_g")))
    return rolled.where(F.col("_g") < 3).select("decade", "operation_type", "projects",
                                                "total_cost_usd")


def project_name_terms(projects: DataFrame, k: int = 20) -> DataFrame:
    """The most frequent words of project names; every word tied at rank k kept.

    Each name contributes one (word, 1, 0) per word and one (word, 0, 1) per
    distinct word, so a name of n words costs O(n) however long it is; the
    sums combine per task before the shuffle.
    """
    words = F.transform(F.regexp_extract_all(F.col("project_name"), F.lit(WORD_PATTERN), 0),
                        lambda w: F.lower(w))
    tagged = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("o"),
                                             F.lit(0).alias("p"))),
        F.transform(F.array_distinct("_w"), lambda w: F.struct(w.alias("word"),
                                                              F.lit(0).alias("o"),
                                                              F.lit(1).alias("p"))))
    per_name = (projects.where(F.col("project_name").isNotNull())
                .select(words.alias("_w"))
                .select(F.inline(tagged)))
    totals = per_name.groupBy("word").agg(
        F.sum("o").cast("bigint").alias("occurrences"),
        F.sum("p").cast("bigint").alias("projects"))
    w = Window.orderBy(F.desc("occurrences"))
    return (totals.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k))


def indicator_keys(unemployment: DataFrame, cpi: DataFrame) -> DataFrame:
    """One row per country-year of either staged indicator.

    Holds what the fact table's pairings of repeated rows add up to (rows and
    greatest values per side), without building them.
    """
    def side(df, value, name):
        return (df.where(F.col("country_code").isNotNull())
                .groupBy(normalize_key("country_code").alias("country_code"),
                         normalize_key("year").alias("year"))
                .agg(F.count("*").alias(f"{name}_rows"), F.max(value).alias(f"{name}_max"),
                     F.max(F.coalesce(value, F.lit(0.0))).alias(f"{name}_top")))
    both = side(unemployment, "unemployment_rate", "u").join(
        side(cpi, "cpi_value", "c"), ["country_code", "year"], "full")
    pairs = F.coalesce("u_rows", F.lit(1)) * F.coalesce("c_rows", F.lit(1))
    return both.withColumn("fact_rows", pairs).drop("u_rows", "c_rows")


def mapped_keys(keys: DataFrame, dim: DataFrame) -> DataFrame:
    """``keys`` of crosswalk countries; a code listed n times counts n times."""
    codes = (dim.groupBy(normalize_key("country_code").alias("country_code"))
             .agg(F.count("*").alias("_times")))
    return (keys.join(broadcast_if_small(codes), "country_code")
            .withColumn("fact_rows", F.col("fact_rows") * F.col("_times")).drop("_times"))


def projects_without_indicators(rollup: DataFrame, keys: DataFrame,
                                dim: DataFrame) -> DataFrame:
    """Rollup country-years without any indicator, which the risk mart drops."""
    keys = keys.select("country_code", F.col("year").alias("approval_year"))
    codes = dim.select(normalize_key("country_code").alias("_code")).distinct()
    missing = rollup.join(keys, ["country_code", "approval_year"], "left_anti")
    small = broadcast_if_small(codes)
    return (missing.join(small, missing["country_code"] == small["_code"], "left")
            .select("country_code", "approval_year", "total_projects_bid",
                    "total_investment_bid", F.col("_code").isNotNull().alias("mapped")))


def indicators_without_projects(keys: DataFrame, rollup: DataFrame) -> DataFrame:
    """Mapped indicator country-years with no project approved that year."""
    approved = rollup.select("country_code", F.col("approval_year").alias("year"))
    return (keys.join(approved, ["country_code", "year"], "left_anti")
            .select("country_code", "year", "fact_rows",
                    F.col("u_max").isNotNull().alias("has_unemployment"),
                    F.col("c_max").isNotNull().alias("has_cpi")))


def risk_index_components(risk: DataFrame) -> DataFrame:
    """The risk index split into its parts, one row per distinct mart row."""
    u, c = F.col("unemployment_rate"), F.col("cpi_value")
    return (risk.groupBy("country_code", "year", "unemployment_rate", "cpi_value",
                         "simple_risk_index")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select("country_code", "year", "unemployment_rate", "cpi_value",
                    "simple_risk_index",
                    (F.coalesce(u, F.lit(0.0)) * RISK_WEIGHT_UNEMPLOYMENT).alias("unemployment_part"),
                    ((F.coalesce(c, F.lit(0.0)) / 100) * RISK_WEIGHT_CPI).alias("cpi_part"),
                    (u.isNull() | c.isNull()).alias("missing_input"), "copies"))


def risk_ranking_by_year(keys: DataFrame) -> DataFrame:
    """Dense rank of mapped countries by risk index within each year.

    The index grows with both indicators, so a country-year's greatest index is
    that of its greatest values.
    """
    per = keys.select("year", "country_code", risk_index("u_top", "c_top").alias("risk"),
                      F.col("fact_rows").alias("rows"))
    by_year = Window.partitionBy("year")
    return per.select("year", "country_code", "risk", "rows",
                      F.dense_rank().over(by_year.orderBy(F.desc("risk"))).alias("risk_rank"),
                      F.count(F.lit(1)).over(by_year).alias("countries_in_year"))


def country_year_panel(keys: DataFrame, dim: DataFrame, unemployment: DataFrame,
                       cpi: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per mapped country-year: indicator means, inflation and project
    totals, without the fact table's fan-out."""
    def side(df, value, out):
        return (df.where(F.col("country_code").isNotNull())
                .groupBy(normalize_key("country_code").alias("country_code"),
                         normalize_key("year").alias("year"))
                .agg(F.avg(value).alias(out)))
    keys = keys.select("country_code", "year")
    countries = dim.select(normalize_key("country_code").alias("country_code"),
                           "country_name")
    panel = (keys.join(broadcast_if_small(countries), "country_code", "inner")
             .join(side(unemployment, "unemployment_rate", "unemployment_rate"),
                   ["country_code", "year"], "left")
             .join(side(cpi, "cpi_value", "cpi_value"), ["country_code", "year"], "left"))
    earlier = (Window.partitionBy("country_code").orderBy("year")
               .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("cpi_value", ignorenulls=True).over(earlier)
    with_prev = panel.withColumn("_prev", prev)
    inflation = F.when(F.col("_prev") > 0,
                       ((F.col("cpi_value") - F.col("_prev")) / F.col("_prev")) * 100)
    totals = rollup.select("country_code", F.col("approval_year").alias("year"),
                           "total_projects_bid", "total_investment_bid", "active_projects")
    return (with_prev.join(totals, ["country_code", "year"], "left")
            .select("country_code", "year", "country_name", "unemployment_rate",
                    "cpi_value", inflation.alias("inflation_pct"), "total_projects_bid",
                    "total_investment_bid", "active_projects"))


def country_profile(dim: DataFrame, latest: DataFrame, inflation: DataFrame,
                    rollup: DataFrame) -> DataFrame:
    """One row per crosswalk country: its latest CPI and unemployment year and
    value, the inflation of the latest CPI year, and its whole project
    portfolio.  Every input is reduced to one row per country before the
    joins, which are therefore bounded by the country list."""
    def latest_of(indicator, year, value):
        return (latest.where(F.col("indicator") == indicator)
                .select("country_code", F.col("latest_year").alias(year),
                        F.col("value").alias(value)))
    year = F.col("year").try_cast("int")
    last_inflation = (inflation.where(year.isNotNull())
                      .groupBy("country_code", year.alias("_y"))
                      .agg(F.max("inflacion_anual_pct").alias("_pct"))
                      .groupBy("country_code")
                      .agg(F.max_by("_pct", "_y").alias("latest_inflation_pct")))
    portfolio = rollup.groupBy("country_code").agg(
        F.sum("total_projects_bid").cast("bigint").alias("projects"),
        F.sum("active_projects").cast("bigint").alias("active_projects"),
        F.sum("total_investment_bid").alias("total_investment"))
    countries = dim.select(normalize_key("country_code").alias("country_code"), "country_name")
    return (countries
            .join(latest_of("cpi", "latest_cpi_year", "latest_cpi"), "country_code", "left")
            .join(last_inflation, "country_code", "left")
            .join(latest_of("unemployment", "latest_unemployment_year",
                            "latest_unemployment_rate"), "country_code", "left")
            .join(portfolio, "country_code", "left")
            .select("country_code", "country_name", "latest_cpi_year", "latest_cpi",
                    "latest_inflation_pct", "latest_unemployment_year",
                    "latest_unemployment_rate", "projects", "active_projects",
                    "total_investment"))
