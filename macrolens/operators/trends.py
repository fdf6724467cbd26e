"""How the portfolio, its investment and the risk mart move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.metrics import risk_index
from macrolens.functions.text import normalize_key, parse_decimal_comma
from macrolens.operators.documents import DELETE
from macrolens.operators.filters import four_characters


def portfolio_status_by_month(history: DataFrame) -> DataFrame:
    """Documents and their total cost per status at the end of each month.

    Each version enters its status in the month it starts and leaves it in the
    month the next one starts.  The entries are added up per status and month
    first, so an unchanged document costs two rows, not one for every month.
    Costs are added as exact decimals, since what enters must leave without a
    trace; only what no decimal holds is added as a double.
    """
    cost = parse_decimal_comma("totl_cost_orig")
    exact = cost.try_cast("decimal(28,6)")
    month = lambda c: F.trunc(F.col(c).cast("date"), "month")
    live = F.when(F.col("op") != DELETE, 1).otherwise(0)
    versions = history.select(
        F.col("publc_sts_nm").alias("status"), month("valid_from").alias("start"),
        month("valid_to").alias("end"), live.alias("n"),
        F.when(cost.isNotNull(), live).otherwise(0).alias("readable"),
        F.coalesce(exact, F.lit(0)).alias("cost"),
        F.when(exact.isNull(), cost).otherwise(0.0).alias("vast"))
    amounts = ["n", "readable", "cost", "vast"]
    enter = versions.select("status", F.col("start").alias("month"), *amounts)
    leave = (versions.where("end is not null")
             .select("status", F.col("end").alias("month"), *[(-F.col(a)).alias(a) for a in amounts]))
    changes = (enter.unionByName(leave).groupBy("status", "month")
               .agg(*[F.sum(a).alias(a) for a in amounts]))
    last = changes.select(F.max("month")).scalar()
    by_month = Window.partitionBy("status").orderBy("month")
    states = changes.select("status", "month", *[F.sum(a).over(by_month).alias(a) for a in amounts],
                            F.lead("month").over(by_month).alias("next"))
    until = F.coalesce(F.add_months("next", -1), last)
    total = F.col("cost").cast("double") + F.coalesce("vast", F.lit(0.0))
    return (states.where("n > 0")
            .select(F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"),
                    "status", F.col("n").alias("documents"),
                    F.when(F.col("readable") > 0, total).alias("total_cost_usd")))


def investment_indicator_lags(rollup: DataFrame, panel: DataFrame, max_lag: int = 5) -> DataFrame:
    """How investment goes along with unemployment and inflation up to
    ``max_lag`` years later.

    Compares the logarithm of a country's approved investment with the
    indicator, both as differences from the country's own means, so that large
    and small countries count alike.  One row per indicator and lag, with NULL
    slope and correlation where the pairs cannot tell.
    """
    year = F.col("year").try_cast("int")
    invested = (rollup.where("total_investment_bid > 0")
                .select("country_code", F.col("approval_year").try_cast("int").alias("from_year"),
                        F.ln("total_investment_bid").alias("x"))
                .where("from_year is not null")
                .withColumn("lag_years", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
                .withColumn("year", F.col("from_year") + F.col("lag_years")))
    measured = (panel.where(year.isNotNull())
                .select("country_code", year.alias("year"), F.inline(F.array(
                    F.struct(F.lit("unemployment").alias("indicator"),
                             F.col("unemployment_rate").alias("y")),
                    F.struct(F.lit("inflation").alias("indicator"), F.col("inflation_pct").alias("y")))))
                .where("y is not null"))
    countries = (invested.join(measured, ["country_code", "year"])
                 .groupBy("indicator", "lag_years", "country_code")
                 .agg(F.count("*").alias("n"), F.regr_sxx("y", "x").alias("xx"),
                      F.regr_sxy("y", "x").alias("xy"), F.regr_syy("y", "x").alias("yy"),
                      (F.min("x") < F.max("x")).alias("x_moves"),
                      (F.min("y") < F.max("y")).alias("y_moves")))
    fits = countries.groupBy("indicator", "lag_years").agg(
        F.sum("n").alias("pairs"), F.count("*").alias("countries"),
        *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")],
        *[F.bool_or(c).alias(c) for c in ("x_moves", "y_moves")])
    known = (F.col("pairs") >= 3) & F.col("x_moves")
    lags = max_lag + 1
    every = rollup.sparkSession.range(2 * lags).select(
        F.when(F.col("id") < lags, "unemployment").otherwise("inflation").alias("indicator"),
        (F.col("id") % lags).cast("int").alias("lag_years"))
    return (every.join(fits, ["indicator", "lag_years"], "left")
            .select("indicator", "lag_years", F.coalesce("pairs", F.lit(0)).alias("pairs"),
                    F.coalesce("countries", F.lit(0)).alias("countries"),
                    F.when(known, F.col("xy") / F.col("xx")).alias("slope"),
                    F.when(known & F.col("y_moves"),
                           F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("r")))


def fed_keys(unemployment: DataFrame, cpi: DataFrame, projects: DataFrame, since) -> DataFrame:
    """Country-years with a staged row loaded at or after ``since``."""
    def keys(df, year):
        return (df.where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
                .select(normalize_key("country_code").alias("country_code"),
                        normalize_key(year).alias("year")))
    return (keys(unemployment, "year").union(keys(cpi, "year"))
            .union(keys(projects.where(four_characters("approval_year")), "approval_year"))
            .distinct())


def risk_summary(keys: DataFrame, rollup: DataFrame, suffix: str) -> DataFrame:
    """The risk mart's rows summed up per country-year, without building them.

    The index grows with both indicators, so the greatest one is that of the
    greatest values.
    """
    totals = rollup.select("country_code", F.col("approval_year").alias("year"),
                           F.col("total_projects_bid").alias(f"projects_{suffix}"),
                           F.col("total_investment_bid").alias(f"investment_{suffix}"))
    return (keys.select("country_code", "year", F.col("fact_rows").alias(f"rows_{suffix}"),
                        risk_index("u_top", "c_top").alias(f"risk_{suffix}"))
            .join(totals, ["country_code", "year"], "left"))


def risk_changes(before: DataFrame, after: DataFrame, fed: DataFrame) -> DataFrame:
    """Country-years of ``after`` that ``fed`` names, beside what they were."""
    both = (after.join(fed, ["country_code", "year"], "left_semi")
            .join(before, ["country_code", "year"], "left"))
    return both.select("country_code", "year", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                       "rows_after", "risk_before", "risk_after", "projects_before", "projects_after",
                       "investment_before", "investment_after")
