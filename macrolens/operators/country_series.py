"""Reports on the country-year panel: gaps, volatility, breaks, waiting projects."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.metrics import risk_index
from macrolens.functions.text import normalize_key

# What a further stretch of a series must save in squared distance.
STRETCH_COST = 0.25
SHORTEST_STRETCH = 3


def by_year(panel: DataFrame) -> DataFrame:
    """The panel with whole-number years; rows with other years are left out."""
    return panel.withColumn("year", F.col("year").try_cast("int")).where("year is not null")


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Every country's years without gaps, indicators estimated between known years.

    Unemployment lies on a straight line, prices grow at an even rate.  Nothing is
    estimated before the first or after the last known value.
    """
    known = by_year(panel).select("country_code", "year", "unemployment_rate", "cpi_value")
    years = known.groupBy("country_code").agg(
        F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    rows = years.join(known, ["country_code", "year"], "left")
    earlier = Window.partitionBy("country_code").orderBy("year")
    later = earlier.rowsBetween(0, Window.unboundedFollowing)

    def ends(value):
        point = F.when(F.col(value).isNotNull(), F.struct(F.col("year").alias("y"), F.col(value).alias("v")))
        return [F.last(point, ignorenulls=True).over(earlier).alias(f"{value}_a"),
                F.first(point, ignorenulls=True).over(later).alias(f"{value}_b")]

    rows = rows.select("*", *ends("unemployment_rate"), *ends("cpi_value"))

    def part(value):
        return (F.col("year") - F.col(f"{value}_a.y")) / (F.col(f"{value}_b.y") - F.col(f"{value}_a.y"))

    a, b = F.col("unemployment_rate_a.v"), F.col("unemployment_rate_b.v")
    line = F.when(F.col("unemployment_rate").isNull(), a + (b - a) * part("unemployment_rate"))
    a, b = F.col("cpi_value_a.v"), F.col("cpi_value_b.v")
    growth = F.when(F.col("cpi_value").isNull() & (a > 0) & (b > 0), a * F.pow(b / a, part("cpi_value")))
    filled = rows.select("country_code", "year", F.coalesce("unemployment_rate", line).alias("unemployment_rate"),
                         F.coalesce("cpi_value", growth).alias("cpi_value"),
                         line.isNotNull().alias("unemployment_estimated"),
                         growth.isNotNull().alias("cpi_estimated"))
    both = F.col("unemployment_rate").isNotNull() & F.col("cpi_value").isNotNull()
    return filled.withColumn("simple_risk_index", F.when(both, risk_index("unemployment_rate", "cpi_value")))


def investment_against_volatility(panel: DataFrame, years: int = 10) -> DataFrame:
    """Investment of each country-year beside how much its indicators moved before.

    Volatility is the standard deviation over the panel years of the look-back, NULL
    below three values.
    """
    back = Window.partitionBy("country_code").orderBy("year").rangeBetween(-years, 0)

    def volatility(value):
        return F.when(F.count(value).over(back) >= 3, F.stddev_samp(value).over(back))

    rows = by_year(panel).select(
        "country_code", "year", "total_investment_bid",
        volatility("inflation_pct").alias("inflation_volatility"),
        volatility("unemployment_rate").alias("unemployment_volatility"))
    rows = rows.where("total_investment_bid is not null")
    totals = rows.groupBy("year").agg(F.sum("total_investment_bid").alias("total"))
    return rows.join(totals, "year").select(
        "country_code", "year", "total_investment_bid",
        F.when(F.col("total") != 0, F.col("total_investment_bid") / F.col("total")).alias("investment_share"),
        "inflation_volatility", "unemployment_volatility")


def cost_waiting_in_high_inflation(projects: DataFrame, panel: DataFrame,
                                   threshold: float = 10.0) -> DataFrame:
    """Cost approved but unsigned during each run of high-inflation years.

    Both the runs and the waiting times are cut into calendar years, so intervals meet
    by an equal join.  A project counts once per run, in the first year that they share.
    """
    order = Window.partitionBy("country_code").orderBy("year")
    high = (by_year(panel).where(F.col("inflation_pct") >= threshold).select("country_code", "year")
            .withColumn("run", F.col("year") - F.row_number().over(order)))
    run = Window.partitionBy("country_code", "run")
    high = high.select("country_code", "year", F.min("year").over(run).alias("run_start"),
                       F.max("year").over(run).alias("run_end"))
    waits = (projects.select(normalize_key("country_code").alias("country_code"), "total_cost_usd",
                             F.to_date("approval_date").alias("since"),
                             F.date_sub(F.to_date("signature_date"), 1).alias("until"))
             .where("since <= until")
             .withColumn("year", F.explode(F.sequence(F.year("since"), F.year("until")))))
    days = 1 + F.date_diff(F.least("until", F.make_date("year", F.lit(12), F.lit(31))),
                           F.greatest("since", F.make_date("year", F.lit(1), F.lit(1))))
    first = F.col("year") == F.greatest("run_start", F.year("since"))
    return waits.join(high, ["country_code", "year"]).groupBy("country_code", "run_start", "run_end").agg(
        F.count_if(first).alias("projects"), F.sum(F.when(first, F.col("total_cost_usd"))).alias("cost_usd"),
        F.sum(F.col("total_cost_usd") * days).alias("cost_days"))


def best_stretches(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, float, float]]:
    """Cut points into stretches with a line each: ``(start, end, slope, height at start)``.

    The cut has the least sum of squared distances and stretch costs, found for every
    prefix of the points from those before it.
    """
    n = len(x)
    cost, best = np.full(n + 1, np.inf), {}
    cost[0] = 0
    for end in range(SHORTEST_STRETCH, n + 1):
        for start in range(end - SHORTEST_STRETCH + 1):
            if not np.isfinite(cost[start]):
                continue
            dx = x[start:end] - x[start:end].mean()
            dy = y[start:end] - y[start:end].mean()
            slope = (dx @ dy) / (dx @ dx)
            total = cost[start] + ((dy - slope * dx) ** 2).sum() + STRETCH_COST
            if total < cost[end]:
                cost[end] = total
                best[end] = start, end, slope, y[start:end].mean() + slope * dx[0]
    out, end = [], n
    while end in best:
        out.append(best[end])
        end = best[end][0]
    return out[::-1]


def series_breaks(cpi: DataFrame) -> DataFrame:
    """Stretches of steady growth in each country's price index, and the steps between.

    Works on one mean per country and year, so a group holds no more than its years.
    """
    points = (by_year(cpi.where("country_code is not null")).groupBy("country_code", "year")
              .agg(F.avg("cpi_value").alias("mean")).where("mean > 0")
              .select("country_code", "year", F.ln("mean").alias("level")))

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values("year")
        x, y = rows["year"].to_numpy(float), rows["level"].to_numpy()
        out, before = [], None
        for start, end, slope, height in best_stretches(x, y):
            step = None if before is None else 100 * np.expm1(
                height - before[2] - before[1] * (x[start] - x[before[0]]))
            out.append((rows["country_code"].iloc[0], int(x[start]), int(x[end - 1]), end - start,
                        100 * np.expm1(slope), step))
            before = start, slope, height
        return pd.DataFrame(out, columns=["country_code", "start_year", "end_year", "points",
                                          "growth_pct", "step_pct"])

    return points.groupBy("country_code").applyInPandas(
        cut, "country_code string, start_year int, end_year int, points long, growth_pct double, "
             "step_pct double").withColumn("step_pct", F.nanvl("step_pct", F.lit(None).cast("double")))
