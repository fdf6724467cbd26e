"""Drift of numeric columns between syncs, from stored quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch size; ranks are then off by less than 0.2 %.
ACCURACY = 2000
POINTS = 400
COLUMN_KEY = ["model", "column_name"]


def numeric_values(staged: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``model, column_name, sync_day, value`` of the given columns, NULLs left out."""
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (staged.select(F.lit(model).alias("model"), F.to_date("loaded_at").alias("sync_day"),
                          F.inline(each)).where("value is not null"))


def summarise(values: DataFrame) -> DataFrame:
    """One mergeable quantile sketch per column and sync."""
    return values.groupBy(*COLUMN_KEY, "sync_day").agg(
        F.count("*").alias("value_count"), F.kll_sketch_agg_double("value", ACCURACY).alias("sketch"))


def value_drift(summaries: DataFrame) -> DataFrame:
    """Each sync's median and its distance from the sync before.

    The distance is the greatest difference between the shares of values up to a
    number.  Each sync is represented by evenly spaced quantiles, of which those up to
    the number are counted.
    """
    before = F.lag("quantiles").over(Window.partitionBy(*COLUMN_KEY).orderBy("sync_day"))
    shares = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    pairs = (summaries.withColumn("quantiles", F.kll_sketch_get_quantile_double("sketch", shares))
             .withColumn("before", before))

    def gap(x):
        return F.abs(F.size(F.filter("quantiles", lambda v: v <= x))
                     - F.size(F.filter("before", lambda v: v <= x)))

    gaps = F.transform(F.concat("quantiles", "before"), gap)
    return pairs.select(
        *COLUMN_KEY, "sync_day", "value_count",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_value"),
        F.when(F.col("before").isNotNull(), F.array_max(gaps) / POINTS).alias("distance"))
