"""Indicator values keyed by country and period: merging syncs, checking exports.

Both take staged rows that carry the raw ``period`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.text import normalize_key

VALUE_KEY = ["indicator", "country_code", "period"]


def period_rows(staged: DataFrame, value: str) -> DataFrame:
    """Staged rows as ``country_code, period, year, value, loaded_at``."""
    return staged.select("country_code", normalize_key("period").alias("period"), "year",
                         F.col(value).alias("value"), "loaded_at")


def merge_indicator_values(rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge a sync's ``rows`` into the stored values, one row per indicator,
    country and period.

    The latest load wins, among equal loads the greatest value.  The order in
    which syncs arrive does not matter, and merging one again changes nothing.
    """
    rows = rows.withColumn("first_loaded_at", F.col("loaded_at"))
    if stored is not None:
        rows = stored.unionByName(rows)
    return (rows.groupBy(*VALUE_KEY)
            .agg(F.max(F.struct("loaded_at", "value", "year")).alias("_won"),
                 F.min("first_loaded_at").alias("first_loaded_at"))
            .select(*VALUE_KEY, "_won.year", "_won.value", "_won.loaded_at", "first_loaded_at"))


def compare_with_exports(exported: DataFrame, landed: DataFrame) -> DataFrame:
    """What exports and landed tables hold for each feed, country and period.

    Both sides are ``feed, country_code, period, value``.  Repeated rows count in
    ``export_rows`` and ``table_rows`` but not in the comparison of values.
    """
    key = ["feed", "country_code", "period"]
    sides = (exported.select(*key, "value", F.lit(1).alias("e"), F.lit(0).alias("t"))
             .unionByName(landed.select(*key, "value", F.lit(0).alias("e"), F.lit(1).alias("t"))))
    values = sides.groupBy(*key, "value").agg(F.sum("e").alias("e"), F.sum("t").alias("t"))
    e, t = F.col("e") > 0, F.col("t") > 0
    counts = values.groupBy(*key).agg(
        F.sum("e").alias("export_rows"), F.sum("t").alias("table_rows"),
        F.count_if(e & t).alias("common_values"), F.count_if(e & ~t).alias("export_only_values"),
        F.count_if(t & ~e).alias("table_only_values"))
    only = F.col("export_only_values") + F.col("table_only_values")
    return counts.withColumn("status", F.when(F.col("table_rows") == 0, "not_landed")
                             .when(F.col("export_rows") == 0, "not_exported")
                             .when(only == 0, "equal").otherwise("differs"))
