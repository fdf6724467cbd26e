"""Indicators as they stood when a project was approved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.operators.ordered import last_before
from macrolens.operators.quality import period_format


def period_end(period: str, year: str) -> Column:
    """Last day of a month or quarter period, else of the year."""
    kind, first = period_format(period), F.substring(period, 1, 4)
    month = (F.when(kind == "monthly", F.substring(period, 6, 2))
             .when(kind == "quarterly", F.substring(period, 7, 1).try_cast("int") * 3)
             .otherwise(12)).try_cast("int")
    number = F.when(kind.isin("monthly", "quarterly"), first).otherwise(F.col(year)).try_cast("int")
    return F.last_day(F.make_date(number, month, F.lit(1)))


def indicators_at_approval(projects: DataFrame, values: DataFrame) -> DataFrame:
    """Projects with the last value of each indicator whose period had ended.

    ``values`` has ``indicator, country_code, period, year, value``, one row per
    period.  Of periods that end on one day a month goes before a quarter, a quarter
    before any other, then the smaller text.  Projects without an approval date are
    left out.
    """
    kind = period_format("period")
    finer = F.when(kind == "monthly", 0).when(kind == "quarterly", 1).otherwise(2)
    ended = (values.where(F.col("year").rlike(r"\A[1-9][0-9]{3}\z"))
             .withColumn("ends", period_end("period", "year"))
             .groupBy("country_code", "ends", "indicator")
             .agg(F.min_by(F.struct("period", "value", "ends"), F.struct(finer, "period")).alias("v")))

    def of(indicator):
        return F.max(F.when(F.col("indicator") == indicator, F.col("v"))).alias(indicator)

    # A period that ends on the day of approval comes after it, so it is not seen.
    days = ended.groupBy("country_code", F.col("ends").alias("day")).agg(
        of("unemployment"), of("cpi")).withColumn("after", F.lit(1)).withColumn("row", F.lit(0))
    asked = projects.where("approval_date is not null").select(
        "project_id", "country_code", "approval_date",
        F.to_date("approval_date").alias("day"), F.lit(0).alias("after"),
        F.monotonically_increasing_id().alias("row"))
    found = last_before(asked.unionByName(days, allowMissingColumns=True), ["country_code"],
                        ["day", "after", "row"], ["unemployment", "cpi"]).where("after = 0")

    def columns(source, value):
        last = f"last_{source}"
        return [F.col(f"{last}.period").alias(f"{source}_period"), F.col(f"{last}.value").alias(value),
                F.date_diff("day", f"{last}.ends").alias(f"{source}_age_days")]

    return found.select("project_id", "country_code", "approval_date",
                        *columns("unemployment", "unemployment_rate"), *columns("cpi", "cpi_value"))
